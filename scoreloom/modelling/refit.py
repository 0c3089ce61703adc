"""Fit additive scorecards using supervised binning, weight of evidence (WoE) encoding and logistic regression.

All scorecards share bins and points and differ only in their base score, because the small groups have too
few defaults to support separate estimates.
"""

import math
from collections.abc import Callable, Mapping
from decimal import Decimal
from itertools import pairwise

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, col, concat, transform

from scoreloom.functions.literals import create_literal_df
from scoreloom.modelling.binning import get_frequent_levels, fit_cuts
from scoreloom.modelling.training import training_set
from scoreloom.scoring.cards import BASE_VARIABLE, Scorecards
from scoreloom.scoring.inputs import (
    CARD_GROUPS,
    LABEL,
    feature_fields,
    label_counts,
    get_numeric_feature_names,
    prepare_features,
)
from scoreloom.scoring.points import explode_outcomes, scored, with_bin_details
from scoreloom.sources.schemas import SCHEMAS

# Score scaling: the anchor score, its good-to-bad odds, and the points to double the odds (PDO).
ANCHOR_SCORE = 600
ANCHOR_ODDS = 19
POINTS_TO_DOUBLE = 50

# Prior weight, in rows, for smoothing each bin's default rate towards the overall rate.
PRIOR_ROWS = 20

# Light L2 regularisation keeps the regression solvable when features are collinear or constant.
RIDGE_PENALTY = 1e-3

_Bins = Mapping[str, list[dict]]


def fit_scorecards(labelled: DataFrame) -> DataFrame:
    """Fit scorecards to labelled feature rows and return them in the `scorecards` schema, with empty reason lists."""
    bins = _fit_bins(prepare_features(labelled))
    zero_point_cards = Scorecards(
        _build_scorecard_rows(bins, lambda group: 0, lambda feature, bin_no: 0)
    )
    woe = _compute_weights_of_evidence(labelled, zero_point_cards)
    slopes, intercepts = _fit_regression(labelled, zero_point_cards, list(bins), woe)
    factor = POINTS_TO_DOUBLE / math.log(2)
    rows = _build_scorecard_rows(
        bins,
        lambda group: ANCHOR_SCORE
        - factor * (math.log(ANCHOR_ODDS) + intercepts[group]),
        lambda feature, bin_no: -factor
        * slopes[feature]
        * woe.get((feature, bin_no), 0.0),
    )
    return create_literal_df(
        labelled.sparkSession,
        [row.asDict(recursive=True) for row in rows],
        SCHEMAS["scorecards"],
    )


def _fit_bins(features: DataFrame) -> _Bins:
    """Fit up to eight range or level bins per feature, plus one for missing values."""
    cuts = fit_cuts(features)
    numeric_cols = get_numeric_feature_names(features)
    bin_defaults = {"lo": None, "hi": None, "level": None, "is_missing": False}

    def build_value_bins(feature: str) -> list[dict]:
        if feature not in numeric_cols:
            return [
                {"level": level} for level in get_frequent_levels(features, feature)
            ]
        # A feature without cut points still needs one bound, since a bin with no bounds matches no numeric value.
        edges = [None, *cuts[feature], None] if cuts.get(feature) else [-math.inf, None]
        return [{"lo": lo, "hi": hi} for lo, hi in pairwise(edges)]

    return {
        field.name: [
            bin_defaults | bin_spec
            for bin_spec in (*build_value_bins(field.name), {"is_missing": True})
        ]
        for field in feature_fields(features)
    }


def _compute_weights_of_evidence(
    labelled: DataFrame, cards: Scorecards
) -> dict[tuple[str, int], float]:
    """Compute each bin's WoE as its increase in the log odds of default. Empty unless both classes are present."""
    by_outcome = (
        explode_outcomes(labelled, cards).groupBy("outcome").agg(*label_counts())
    )
    counts = (
        with_bin_details(by_outcome, cards)
        .groupBy("variable", "bin_no")
        .sum("good_count", "bad_count")
        .collect()
    )
    total_good = sum(good for *_, good, _ in counts)
    total_bad = sum(bad for *_, bad in counts)
    if not total_good or not total_bad:
        return {}
    prior = PRIOR_ROWS / (total_good + total_bad)
    return {
        (feature, bin_no): math.log(
            (bad / total_bad + prior) / (good / total_good + prior)
        )
        for feature, bin_no, good, bad in counts
        if bin_no is not None
    }


def _fit_regression(
    labelled: DataFrame,
    cards: Scorecards,
    features: list[str],
    woe: Mapping[tuple[str, int], float],
) -> tuple[dict[str, float], dict[str, float]]:
    """Fit a logistic regression on WoE values, returning a slope per feature and an intercept per scorecard."""
    if not woe:
        return dict.fromkeys(features, 0.0), dict.fromkeys(
            CARD_GROUPS, -math.log(ANCHOR_ODDS)
        )
    woe_by_outcome = cards.per_outcome(
        lambda outcome: woe.get((outcome.variable.name, outcome.bin_no), 0.0), "double"
    )
    group_one_hot = array(
        *((col("card_group") == group).cast("double") for group in CARD_GROUPS)
    )
    inputs = concat(
        transform("outcomes", lambda outcome_id: woe_by_outcome[outcome_id]),
        group_one_hot,
    )
    encoded = scored(labelled, cards).withColumn("features", array_to_vector(inputs))
    with training_set(encoded, labelled.count()) as train_df:
        model = GeneralizedLinearRegression(
            family="binomial", labelCol=LABEL, regParam=RIDGE_PENALTY
        ).fit(train_df)
    coefficients = model.coefficients.toArray()
    slopes = coefficients[: len(features)]
    offsets = coefficients[len(features) :]
    return dict(zip(features, slopes, strict=True)), dict(
        zip(CARD_GROUPS, model.intercept + offsets, strict=True)
    )


def _build_scorecard_rows(
    bins: _Bins, base_fn: Callable[[str], float], points_fn: Callable[[str, int], float]
) -> list[Row]:
    """Build the rows of all scorecards, with points rounded to integers."""

    def build_bin_row(bin_spec: dict, points: float) -> Row:
        return Row(**bin_spec, points=Decimal(round(points)))

    shared_bins = {
        feature: [
            build_bin_row(bin_spec, points_fn(feature, bin_no))
            for bin_no, bin_spec in enumerate(bin_specs, 1)
        ]
        for feature, bin_specs in bins.items()
    }

    def build_card(group: str) -> dict[str, list[Row]]:
        return {
            BASE_VARIABLE: [build_bin_row({"is_missing": False}, base_fn(group))]
        } | shared_bins

    return [
        Row(
            model_group=group,
            variable=variable,
            card_order=order,
            dimension=None,
            bins=bin_rows,
            reasons=[],
        )
        for group in CARD_GROUPS
        for order, (variable, bin_rows) in enumerate(build_card(group).items())
    ]
