"""Prepare features for scoring and assign each row to a scorecard."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    least,
    lit,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from scoreloom.functions.dates import month_index
from scoreloom.functions.numbers import first_match, null_if_nan, zero_if_null
from scoreloom.identity.persons import PERSON_KEY
from scoreloom.scoring.cards import Scorecards
from scoreloom.sources.catalog import Sources

ROW_KEYS = ("user_id", "base_month")
ROUTING_INPUTS = ("mob", "model_od", "is_inactive_w_12m")
GROUP_COLUMNS = ("mob_group", "model_group", "card_group")
SCORE_COLUMNS = ("outcomes", "raw_score", "score", "score_bin")
LABEL = "went_bad"

# Key, scorecard routing, score and label columns. All other columns are features.
NON_FEATURES = frozenset(
    {PERSON_KEY, *ROW_KEYS, *ROUTING_INPUTS, *GROUP_COLUMNS, *SCORE_COLUMNS, LABEL}
)

CARD_GROUPS = ("mob0", "mob1-6", "mob7-12", "mob12+", "od", "inactive")
FALLBACK_CARD = "mob0"
OVERDUE_CARD_FROM_DAYS = 90

# Tenure grows every month for all users, so it is normalised by the time elapsed since this month.
TENURE_ORIGIN = 202201
TENURE_FEATURES = ("dynamic_app_tenure", "dynamic_sign_tenure")

# For features whose name contains one of these keywords, null means "never borrowed", which is distinct from 0.
NULL_PRESERVING_KEYWORDS = ("loan", "days_since")


def load_history_and_scorecards(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Scorecards]:
    """Load the feature history and the production scorecards from a data directory."""
    sources = Sources.parquet(spark, data_dir)
    return sources["feature_history"], Scorecards.load(sources["scorecards"])


def feature_fields(df: DataFrame) -> list[StructField]:
    """Return the schema fields of the feature columns."""
    return [field for field in df.schema if field.name not in NON_FEATURES]


def get_numeric_feature_names(df: DataFrame) -> list[str]:
    """Return the names of the numeric feature columns."""
    return [
        field.name
        for field in feature_fields(df)
        if isinstance(field.dataType, NumericType)
    ]


def unpivot_features(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the numeric features to `id_cols`, `feature` and `value`, replacing NaN with null."""
    value_cols = [col(name).cast("double") for name in get_numeric_feature_names(df)]
    unpivoted_df = df.select(*id_cols, *value_cols).unpivot(
        [*id_cols], None, "feature", "value"
    )
    return unpivoted_df.withColumn("value", null_if_nan("value"))


def is_labelled() -> Column:
    """Return a predicate for rows with a known good/bad label."""
    return col(LABEL).isin(0, 1)


def label_counts() -> list[Column]:
    """Return the aggregate expressions for `good_count` and `bad_count`."""
    return [
        count_if(col(LABEL) == 0).alias("good_count"),
        count_if(col(LABEL) == 1).alias("bad_count"),
    ]


def prepare_features(df: DataFrame) -> DataFrame:
    """Normalise tenure, fill nulls, and add `mob_group`, `model_group` and `card_group`.

    `model_group` is null for segments with no fitted scorecard; those fall back to the new-customer scorecard.
    """
    mob = col("mob")
    mob_group_col = col("mob_group")
    is_active = col("is_inactive_w_12m") == 0
    is_inactive = col("is_inactive_w_12m") == 1
    model_group_expr = first_match(
        [
            (col("model_od") >= OVERDUE_CARD_FROM_DAYS, when(is_active, "od")),
            (is_active & (mob_group_col != "0"), concat(lit("mob"), mob_group_col)),
            (is_inactive & (mob_group_col == "0"), "mob0"),
            (is_inactive & (mob_group_col == "12+"), "inactive"),
        ]
    )
    mob_group_expr = first_match(
        [(mob == 0, "0"), (mob <= 6, "1-6"), (mob <= 12, "7-12")], "12+"
    )
    numeric_cols = {
        name: _prepare_column(df.schema[name]) for name in get_numeric_feature_names(df)
    }
    return (
        df.withColumns({**numeric_cols, "mob_group": mob_group_expr})
        .withColumn("model_group", model_group_expr)
        .withColumn("card_group", coalesce("model_group", lit(FALLBACK_CARD)))
    )


def _prepare_column(field: StructField) -> Column:
    value = (
        null_if_nan(field.name)
        if isinstance(field.dataType, DoubleType | FloatType)
        else col(field.name)
    )
    if field.name in TENURE_FEATURES:
        max_tenure_days = (
            month_index(col("base_month")) - month_index(lit(TENURE_ORIGIN))
        ) * 30
        tenure_ratio = zero_if_null(value) / greatest(max_tenure_days, lit(1))
        return least(greatest(tenure_ratio, lit(0.0)), lit(1.0))
    return (
        value
        if any(keyword in field.name for keyword in NULL_PRESERVING_KEYWORDS)
        else zero_if_null(value)
    )
