"""Load document-store exports into one typed table per feed, and quarantine invalid records with a rejection reason."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from scoreloom.functions.numbers import first_match
from scoreloom.functions.parsing import parse_json_object, leading_time, text_amount
from scoreloom.operators.joins import union_all
from scoreloom.session import run_concurrently, temporary_settings
from scoreloom.sources.files import work_folder
from scoreloom.sources.schemas import SCHEMAS
from scoreloom.sources.store import TableStore

# The supported feeds and their document fields.
FEED_FIELDS = {
    "usage": ("program",),
    "device": ("model", "session_cnt"),
    "kyc": ("kyctype", "isvisibletoadmin", "adminaction", "rejectionreason"),
    "command": ("a_type", "old_state", "new_state"),
    "order": ("amount", "paymenttype", "status"),
    "call": ("amount",),
    "game": ("phone_no", "total_price", "item_name", "status_code"),
    "parking": ("plate_number", "amount", "payment_type", "refund_amount", "pay"),
    "penalty": ("plate_number", "paid_date", "inv_data"),
    "saved_car": ("plate_number", "car_number", "car_string"),
    "car_info": ("plate_number", "owner_regnum"),
}
FEEDS_WITHOUT_USER = ("game", "car_info")
REQUIRED_AMOUNTS = {
    "order": "amount",
    "call": "amount",
    "parking": "amount",
    "game": "total_price",
}

# Parsers for non-string fields.
FIELD_PARSERS = {
    "amount": text_amount,
    "total_price": text_amount,
    "refund_amount": text_amount,
    "session_cnt": lambda raw_value: raw_value.try_cast("int"),
    "pay": lambda raw_value: raw_value.try_cast("boolean"),
    "isvisibletoadmin": lambda raw_value: raw_value.try_cast("boolean"),
}

# A validated record takes about 20x its shuffle size in memory, so allocate this many shuffle partitions
# per input split, and let AQE coalesce them only up to this size.
PARTITIONS_PER_SPLIT = 4
PARTITION_SIZE = "8m"

QUARANTINE_TABLE = "feed_quarantine"
_ID_COLUMNS = ("record_id", "user_id", "merchant_id", "transaction_id")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read feed records from JSON Lines files, preserving corrupt lines in `unreadable_line`."""
    schema = f"{SCHEMAS['app_feed']}, unreadable_line string"
    return spark.read.json(path, schema, columnNameOfCorruptRecord="unreadable_line")


def ingest(exported: DataFrame, store: TableStore) -> None:
    """Overwrite the `feed_<name>` tables with valid records, and the quarantine table with all other rows, unchanged.

    The export is read and validated once, into a staging table partitioned by destination. Each destination then
    reads only its own partition. The task count scales with the export size, so the task size stays bounded.
    """
    spark = exported.sparkSession
    validated_df = with_outcome(exported)
    validated_df = validated_df.withColumn(
        "bound_for",
        when(col("outcome") == "ok", col("feed")).otherwise(QUARANTINE_TABLE),
    )
    with work_folder(spark, "ingest") as staging_dir:
        with temporary_settings(spark, _shuffle_settings(exported)):
            validated_df.write.partitionBy("bound_for").parquet(f"{staging_dir}/judged")
        staged_df = spark.read.schema(validated_df.schema).parquet(
            f"{staging_dir}/judged"
        )
        tables = {
            f"feed_{feed}": _select_typed_feed(staged_df, feed) for feed in FEED_FIELDS
        }
        tables[QUARANTINE_TABLE] = staged_df.filter(
            col("bound_for") == QUARANTINE_TABLE
        ).select(*exported.columns, "outcome")
        run_concurrently(
            spark, (partial(store.replace, name, df) for name, df in tables.items())
        )


def with_outcome(exported: DataFrame) -> DataFrame:
    """Add `time`, the `fields` parsed from `doc`, and `outcome`: the row's first validation error or 'ok'.

    Rows are deduplicated with a count aggregation and the duplicates are restored afterwards as 'copy', so even
    a heavily duplicated record is shuffled and parsed at most once per task.
    """
    feed, fields = col("feed"), col("fields")
    all_fields = dict.fromkeys(name for names in FEED_FIELDS.values() for name in names)
    amount = first_match(
        [(feed == name, fields[field]) for name, field in REQUIRED_AMOUNTS.items()]
    )
    rejection_rules = [
        (feed.isNull() | ~feed.isin(list(FEED_FIELDS)), "unknown_feed"),
        (isnull("time"), "bad_time"),
        (fields.isNull(), "bad_doc"),
        (isnull("user_id") & ~feed.isin(*FEEDS_WITHOUT_USER), "no_user"),
        (
            feed.isin(list(REQUIRED_AMOUNTS)) & text_amount(amount).isNull(),
            "bad_amount",
        ),
    ]
    counts_df = exported.groupBy(*exported.columns).agg(count("*").alias("deliveries"))
    deduplicated_df = (
        counts_df.filter(col("deliveries") > 0)
        .drop("deliveries")
        .withColumns(
            {
                "time": leading_time(col("createdat")),
                "fields": parse_json_object(col("doc"), all_fields),
            }
        )
        .withColumn("outcome", first_match(rejection_rules, "ok"))
    )
    duplicates_df = _replicate_rows(
        counts_df.filter(col("deliveries") > 1), col("deliveries") - 1
    )
    return union_all(
        [
            deduplicated_df,
            duplicates_df.select(*exported.columns, lit("copy").alias("outcome")),
        ]
    )


def summarize_ingest(store: TableStore) -> DataFrame:
    """Return the row count and time range per feed and outcome from the tables written by `ingest`."""
    accepted_dfs = (
        store.read(f"feed_{feed}").select(
            lit(feed).alias("feed"), lit("ok").alias("outcome"), "time"
        )
        for feed in FEED_FIELDS
    )
    rejected_df = store.read(QUARANTINE_TABLE).select(
        "feed", "outcome", leading_time(col("createdat")).alias("time")
    )
    return (
        union_all([*accepted_dfs, rejected_df])
        .groupBy("feed", "outcome")
        .agg(
            count("*").alias("row_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def _shuffle_settings(exported: DataFrame) -> dict[str, str]:
    configured_partitions = int(
        exported.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return {
        "spark.sql.shuffle.partitions": str(
            max(
                configured_partitions,
                PARTITIONS_PER_SPLIT * exported.rdd.getNumPartitions(),
            )
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": PARTITION_SIZE,
    }


def _replicate_rows(
    df: DataFrame, num_copies: Column, chunk_size: int = 100_000
) -> DataFrame:
    """Repeat each row `num_copies` times (must be positive). Large counts are chunked and repartitioned to avoid skew."""
    chunks_df = df.withColumn(
        "_done", explode(sequence(lit(0), num_copies - 1, lit(chunk_size)))
    )
    copies_in_chunk = least(num_copies - col("_done"), lit(chunk_size)).cast("int")
    return chunks_df.repartition("record_id", "_done").withColumn(
        "_done", explode(array_repeat(lit(0), copies_in_chunk))
    )


def _select_typed_feed(staged_df: DataFrame, feed: str) -> DataFrame:
    def parse_field(name: str) -> Column:
        raw_value = col("fields")[name]
        return (
            FIELD_PARSERS[name](raw_value) if name in FIELD_PARSERS else raw_value
        ).alias(name)

    return staged_df.filter(col("bound_for") == feed).select(
        *_ID_COLUMNS, "time", *map(parse_field, FEED_FIELDS[feed])
    )
