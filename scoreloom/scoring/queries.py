"""Named queries that expose each scoring stage for the stored feature history."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.scoring.inputs import (
    GROUP_COLUMNS,
    ROW_KEYS,
    feature_fields,
    load_history_and_scorecards,
    prepare_features,
)
from scoreloom.scoring.points import explode_outcomes, scored, with_bin_details
from scoreloom.scoring.ranks import RANK_DIMENSIONS, with_ranks
from scoreloom.scoring.reasons import (
    REASON_COLUMNS,
    SIGNAL_COLUMNS,
    with_customer_facing_reason,
    with_top_reasons,
)
from scoreloom.sources.catalog import Sources


def scoring_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's prepared features and assigned scorecard."""
    prepared_df = prepare_features(Sources.parquet(spark, data_dir)["feature_history"])
    return prepared_df.select(
        *ROW_KEYS,
        *GROUP_COLUMNS,
        *(field.name for field in feature_fields(prepared_df))
    )


def scorecard_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break each score down into the bin and points of every variable."""
    history_df, cards = load_history_and_scorecards(spark, data_dir)
    binned_df = with_bin_details(explode_outcomes(history_df, cards), cards)
    return binned_df.select(*ROW_KEYS, "variable", "card_group", "bin_no", "points")


def final_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw score, group-adjusted score and score bin (10 to 1)."""
    history_df, cards = load_history_and_scorecards(spark, data_dir)
    return scored(history_df, cards).select(
        *ROW_KEYS, "model_group", "card_group", "raw_score", "score", "score_bin"
    )


def reason_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate customer-facing reason for each score, with its severity."""
    history_df, cards = load_history_and_scorecards(spark, data_dir)
    return with_bin_details(
        with_customer_facing_reason(explode_outcomes(history_df, cards), cards), cards
    ).select(
        *ROW_KEYS,
        "variable",
        "points",
        "library_points",
        "reason_code",
        "signal",
        "is_positive",
        "severity"
    )


def top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five non-contradictory customer-facing reasons for each score."""
    history_df, cards = load_history_and_scorecards(spark, data_dir)
    return with_top_reasons(scored(history_df, cards), cards).select(
        *ROW_KEYS, *REASON_COLUMNS, *SIGNAL_COLUMNS
    )


def dimension_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identity, credit history, capacity and behaviour ranks displayed with each score."""
    history_df, cards = load_history_and_scorecards(spark, data_dir)
    return with_ranks(scored(history_df, cards), cards).select(
        *ROW_KEYS, *RANK_DIMENSIONS
    )
