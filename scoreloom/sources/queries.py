"""Named ingest and export queries, each returning a validation summary of its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from scoreloom.operators.joins import union_all
from scoreloom.operators.narrowing import (
    compute_column_ranges,
    downcast_numeric_columns,
    get_numeric_columns,
)
from scoreloom.sources import ingest, sheets
from scoreloom.sources.catalog import Sources
from scoreloom.sources.files import work_folder
from scoreloom.sources.store import TableStore


def feed_ingest_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the app feed to JSON Lines, ingest it into typed and quarantine tables, and count the outcomes."""
    store = TableStore(spark, output_dir)
    with work_folder(spark, "feed-export") as folder:
        Sources.parquet(spark, data_dir)["app_feed"].write.json(f"{folder}/lines")
        ingest.ingest(ingest.read_export(spark, f"{folder}/lines"), store)
    return ingest.summarize_ingest(store)


def scorecard_load_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the scorecards to CSV sheets, load them into the store, and report bin and reason coverage gaps."""
    store = TableStore(spark, output_dir)
    with work_folder(spark, "sheets") as folder:
        sheets.export_sheets(
            Sources.parquet(spark, data_dir)["scorecards"], str(folder)
        )
        store.replace("card_bins", sheets.read_sheet(spark, str(folder), "bins"))
        store.replace(
            "reason_library", sheets.read_sheet(spark, str(folder), "reasons")
        )
    return sheets.find_coverage_gaps(
        sheets.build_cards_from_sheets(
            store.read("card_bins"), store.read("reason_library")
        )
    )


def monthly_snapshot_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one snapshot table per month of the feature history, and return control totals for each."""
    history = Sources.parquet(spark, data_dir)["feature_history"]
    store = TableStore(spark, output_dir)
    snapshots = [
        store.read(name).withColumn("snapshot_name", lit(name))
        for name in store.replace_each("features", history, "base_month")
    ]
    return (
        union_all(snapshots or [history.withColumn("snapshot_name", lit(""))])
        .groupBy("snapshot_name", "base_month")
        .agg(
            count("*").alias("row_count"),
            count_if(col("is_inactive_w_12m") == 1).alias("inactive_rows"),
            count_if(isnull("age")).alias("null_age_rows"),
            F.sum("model_od").alias("model_od_sum"),
        )
    )


def narrow_numeric_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the feature history downcast to the smallest numeric types that fit, and report each column's type."""
    history = Sources.parquet(spark, data_dir)["feature_history"]
    store = TableStore(spark, output_dir)
    ranges = compute_column_ranges(history)
    store.replace("narrow_feature_history", downcast_numeric_columns(history, ranges))
    stored_df = store.read("narrow_feature_history")
    dtypes = dict(stored_df.dtypes)
    numeric_columns = get_numeric_columns(stored_df)
    column_stats = (
        struct(
            lit(column.name).alias("column_name"),
            lit(dtypes[column.name]).alias("narrow_type"),
            lit(column.least).cast("double").alias("min_value"),
            lit(column.greatest).cast("double").alias("max_value"),
            count(numeric_columns[column.name]).alias("value_count"),
        )
        for column in ranges
    )
    return stored_df.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )
