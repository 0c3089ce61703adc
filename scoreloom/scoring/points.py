"""Bin feature values and sum their scorecard points into a score."""

import math
from collections.abc import Collection, Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    expr,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import NumericType, StructField

from scoreloom.functions.literals import complex_literal
from scoreloom.functions.numbers import POINTS_TYPE, bucketize, first_match
from scoreloom.scoring.cards import Scorecards, Variable
from scoreloom.scoring.inputs import CARD_GROUPS, feature_fields, prepare_features

SCORE_ADJUSTMENTS = {"mob0": 40, "od": -10, "inactive": -50}
MIN_SCORE = 200

# The ten score bins from worst to best, and the lower bound of every bin except the first.
SCORE_BINS = ("10", "9", "8", "7", "6", "5", "4", "3", "2", "1")
SCORE_BIN_LOWER_BOUNDS = (245, 310, 370, 425, 470, 510, 545, 585, 630)
UNSCORED_BIN = "nan"

# Points have four decimal places, so they are scaled by this factor and summed as integers.
UNITS_PER_POINT = 10_000

# The lambda is intentional: it excludes the binning projection from whole-stage code generation, which
# would emit a single method too large for the JVM to compile. When generated separately, the
# projection is split into small methods and runs several times faster.
_EMPTY_ARRAY_SQL = "filter(array(0), number -> false)"


def scored(features_df: DataFrame, cards: Scorecards) -> DataFrame:
    """Prepare features and add `outcomes`, `units` (scaled points per outcome), `raw_score`, `score` and `score_bin`.

    Scores are null for rows whose scorecard does not exist.
    """
    prepared_df = prepare_features(features_df)
    base_units = complex_literal(
        {
            group: to_scaled_points(points)
            for group, points in cards.base_points.items()
        },
        "map<string, long>",
    )
    outcome_units = cards.per_place(
        lambda outcome: to_scaled_points(outcome.points), "long"
    )
    total_units = base_units[col("card_group")] + sum_scaled_points(
        cards, cards.variables
    )
    adjustment = first_match(
        [
            (col("model_group") == group, offset)
            for group, offset in SCORE_ADJUSTMENTS.items()
        ],
        0,
    )
    adjusted_score = col("raw_score") + adjustment
    return (
        prepared_df.withColumn("outcomes", _match_outcomes(prepared_df, cards))
        # The generator blocks pushdown of downstream score filters, which would re-evaluate the binning.
        .withColumn("units", explode_outer(array(outcome_units)))
        .withColumn(
            "raw_score",
            (total_units * lit(Decimal(1) / UNITS_PER_POINT)).cast(POINTS_TYPE),
        )
        .withColumn(
            "score",
            when(adjusted_score < MIN_SCORE, MIN_SCORE)
            .otherwise(adjusted_score)
            .cast(POINTS_TYPE),
        )
        .withColumn("score_bin", score_bin(col("score")))
    )


def score_with_known_cards(features_df: DataFrame, cards: Scorecards) -> DataFrame:
    """Score only the rows whose scorecard exists. The filter is on `card_group`, so it runs before binning."""
    scored_df = scored(features_df, cards).filter(
        col("card_group").isin(list(cards.base_points))
    )
    return scored_df.withColumn(
        "score", coalesce("score", lit(MIN_SCORE).cast(POINTS_TYPE))
    )


def explode_outcomes(features_df: DataFrame, cards: Scorecards) -> DataFrame:
    """Prepare features and explode each row into one row per scorecard variable, with its `outcome` index."""
    prepared_df = prepare_features(features_df)
    # A plain explode would add a filter on the array size and evaluate the binning twice.
    binned_df = prepared_df.withColumn("outcomes", _match_outcomes(prepared_df, cards))
    return binned_df.select(
        *prepared_df.columns, explode_outer("outcomes").alias("outcome")
    ).filter(isnotnull("outcome"))


def with_bin_details(df: DataFrame, cards: Scorecards) -> DataFrame:
    """Add the `variable`, `card_group`, `bin_no` and `points` of each `outcome`. Aggregate first if possible."""
    lookups = {
        "variable": cards.per_outcome(lambda outcome: outcome.variable.name, "string"),
        "card_group": cards.per_outcome(
            lambda outcome: outcome.variable.card_group, "string"
        ),
        "bin_no": cards.per_outcome(lambda outcome: outcome.bin_no, "int"),
        "points": cards.per_outcome(lambda outcome: outcome.points, POINTS_TYPE),
    }
    return df.withColumns(
        {name: lookup[col("outcome")] for name, lookup in lookups.items()}
    )


def score_bin(score: Column) -> Column:
    """Map a score to its bin, where '1' is the best."""
    return coalesce(
        bucketize(score, SCORE_BIN_LOWER_BOUNDS, SCORE_BINS), lit(UNSCORED_BIN)
    )


def to_scaled_points(points: Decimal) -> int:
    """Convert points to an integer scaled by `UNITS_PER_POINT`."""
    return int(points * UNITS_PER_POINT)


def sum_scaled_points(cards: Scorecards, variables: Collection[Variable]) -> Column:
    """Sum a scored row's scaled points over the given variables that are on its scorecard."""
    terms = {
        group: [
            f"units[{index}]"
            for index, variable in enumerate(cards.on_card(group))
            if variable in variables
        ]
        for group in CARD_GROUPS
    }
    return _case_by_card_group(
        {group: " + ".join(terms[group]) or "0L" for group in terms}, "0L"
    )


def _match_outcomes(prepared_df: DataFrame, cards: Scorecards) -> Column:
    """Build an array with the outcome index of the first matching bin for each variable on the row's scorecard.

    This takes a few hundred comparisons, which are much faster to build as SQL strings than as Column objects.
    """
    fields_by_name = {field.name: field for field in feature_fields(prepared_df)}
    outcome_indices = {
        outcome.key: str(index) for index, outcome in enumerate(cards.outcomes)
    }

    def build_case_sql(variable: Variable) -> str:
        field = fields_by_name.get(variable.name)
        unmatched_index = outcome_indices[variable, None]
        when_clauses = " ".join(
            f"WHEN {predicate} THEN {outcome_indices[variable, bin_no]}"
            for bin_no, bin_spec in enumerate(variable.bins, 1)
            if bin_spec and (predicate := _build_bin_predicate(field, bin_spec))
        )
        return (
            f"CASE {when_clauses} ELSE {unmatched_index} END"
            if when_clauses
            else unmatched_index
        )

    sql_by_group = {
        group: ", ".join(map(build_case_sql, cards.on_card(group)))
        for group in CARD_GROUPS
    }
    return _case_by_card_group(
        {group: f"array({sql_by_group[group]})" for group in sql_by_group},
        _EMPTY_ARRAY_SQL,
    )


def _case_by_card_group(sql_by_group: Mapping[str, str], default_sql: str) -> Column:
    when_clauses = " ".join(
        f"WHEN '{group}' THEN {sql}" for group, sql in sql_by_group.items()
    )
    return expr(f"CASE card_group {when_clauses} ELSE {default_sql} END")


def _build_bin_predicate(field: StructField | None, bin_spec: Row) -> str:
    """Build a bin's SQL predicate, or an empty string if it cannot match. An unknown feature is treated as null."""
    if field is None:
        return "true" if bin_spec.is_missing else ""
    quoted_name = "`" + field.name.replace("`", "``") + "`"
    predicates = [f"{quoted_name} IS NULL"] if bin_spec.is_missing else []
    if isinstance(field.dataType, NumericType):
        bounds = {">=": bin_spec.lo, "<": bin_spec.hi}
        predicates.append(
            " AND ".join(
                f"{quoted_name} {op} {_double_literal(bound)}"
                for op, bound in bounds.items()
                if bound is not None
            )
        )
    elif bin_spec.level is not None:
        predicates.append(
            f"{quoted_name} = CAST(X'{bin_spec.level.encode().hex()}' AS string)"
        )
    return " OR ".join(filter(None, predicates))


def _double_literal(value: float) -> str:
    return f"{value!r}D" if math.isfinite(value) else f"CAST('{value}' AS double)"
