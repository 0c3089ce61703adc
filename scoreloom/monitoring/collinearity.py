"""Multicollinearity diagnostics for scorecard variables."""

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer

from scoreloom.functions.literals import create_literal_df
from scoreloom.scoring.cards import Scorecards
from scoreloom.scoring.points import to_scaled_points, scored

# Above this R-squared against the other variables, the variance inflation factor (VIF) is not meaningful.
MAX_R_SQUARED = 0.999999

_REPORT_SCHEMA = "card_group string, variable string, row_count long, max_correlation double, vif double"


def compute_collinearity(features: DataFrame, cards: Scorecards) -> DataFrame:
    """Compute the maximum absolute pairwise correlation and the VIF of each scorecard variable's points.

    Spark counts bin co-occurrences within each scorecard, which gives exact sums of products for any number of
    rows. Only one row per scorecard and variable pair is collected to the driver. Constant variables get null
    metrics and are excluded from the metrics of the others.
    """
    variable_names = cards.per_outcome(lambda outcome: outcome.variable.name, "string")
    scaled_points = cards.per_outcome(
        lambda outcome: to_scaled_points(outcome.points), "decimal(12,0)"
    )
    left = col("one")
    right = col("other")
    row_count = col("count")
    moments = (
        scored(features, cards)
        .select("card_group", "outcomes", explode_outer("outcomes").alias("one"))
        .select("card_group", left, explode_outer("outcomes").alias("other"))
        .groupBy("card_group", left, right)
        .count()
        .filter(left.isNotNull())
        .groupBy(
            "card_group",
            variable_names[left].alias("variable"),
            variable_names[right].alias("partner"),
        )
        .agg(
            F.sum(row_count).alias("rows"),
            F.sum(row_count * scaled_points[left]).alias("points"),
            F.sum(row_count * scaled_points[left] * scaled_points[right]).alias(
                "products"
            ),
        )
    )
    by_card = defaultdict(dict)
    for pair in moments.collect():
        by_card[pair.card_group][pair.variable, pair.partner] = pair
    report = [
        {"card_group": card, **metrics}
        for card, pairs in by_card.items()
        for metrics in _compute_collinearity_metrics(pairs)
    ]
    return create_literal_df(features.sparkSession, report, _REPORT_SCHEMA)


def _compute_collinearity_metrics(
    pairs: Mapping[tuple[str, str], Row],
) -> Iterator[dict]:
    def comoment(left: str, right: str) -> int:
        """Return the covariance times the squared row count, as an exact integer."""
        pair = pairs[left, right]
        return pair.rows * int(pair.products) - int(pair.points) * int(
            pairs[right, left].points
        )

    variables = sorted({variable for variable, _ in pairs})
    non_constant = [variable for variable in variables if comoment(variable, variable)]
    scaled_stds = np.sqrt(
        [float(comoment(variable, variable)) for variable in non_constant]
    )
    comoments = np.array(
        [
            float(comoment(left, right))
            for left in non_constant
            for right in non_constant
        ]
    )
    correlations = (
        comoments.reshape(len(non_constant), len(non_constant))
        / np.outer(scaled_stds, scaled_stds)
    ).clip(-1, 1)
    for variable in variables:
        metrics = {"variable": variable, "row_count": pairs[variable, variable].rows}
        if variable in non_constant:
            is_other = np.array([name != variable for name in non_constant])
            pair_corrs = correlations[non_constant.index(variable), is_other]
            r_squared = max(
                0,
                pair_corrs
                @ np.linalg.lstsq(
                    correlations[is_other][:, is_other], pair_corrs, rcond=1e-12
                )[0],
            )
            metrics["max_correlation"] = max(np.abs(pair_corrs), default=None)
            metrics["vif"] = 1 / (1 - r_squared) if r_squared <= MAX_R_SQUARED else None
        yield metrics
