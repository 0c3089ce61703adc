"""Operators on ordered rows: latest row, gap filling, streaks and running totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    last,
    lead,
    sequence,
    spark_partition_id,
    struct,
    unix_date,
)

from scoreloom.functions.dates import month_from_index, month_index
from scoreloom.functions.numbers import zero_if_null
from scoreloom.sources.files import checkpoint_to_shared_storage


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to `order_cols`, with nulls sorting lowest.

    Ties are broken by the greatest of the remaining columns, so the result is deterministic. Aggregating instead
    of ranking over a window means that each task shuffles only one row per key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_cols, *other_cols)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def forward_fill_months(
    df: DataFrame, keys: Sequence[str], month_col: str, fill_cols: Sequence[str]
) -> DataFrame:
    """Fill in the missing months of a series with one row per key and yyyymm month.

    Each of `fill_cols` is forward-filled with its last non-null value, and `is_filled` marks the added months.
    The series is not extended beyond a key's first and last month.
    """
    window = Window.partitionBy(*keys).orderBy(month_col)
    index = month_index(col(month_col))
    return (
        df.withColumns(
            {
                **{
                    name: last(name, ignorenulls=True).over(window)
                    for name in fill_cols
                },
                "_until": coalesce(lead(index).over(window) - 1, index),
            }
        )
        .withColumn("_index", explode(sequence(index, "_until")))
        .withColumns(
            {
                "is_filled": col("_index") > index,
                month_col: month_from_index(col("_index")),
            }
        )
        .drop("_until", "_index")
    )


def with_streak(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Add `streak`, a group ID shared by consecutive days (gaps and islands). Expects one row per key and day."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(date_col))
    return df.withColumn("streak", unix_date(date_col) - row_number)


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add `<name>_before` (sum over preceding rows) and `<name>_total` (sum over the key) for each of `sum_cols`.

    `df` must have one row per key and `order_col` value. Rows are split into equal-sized range partitions, which are
    summed in parallel and then offset by the preceding partitions' totals, so no task has to sort a whole key. The
    range boundaries come from a sample, so a checkpoint ensures that both consumers see the same partitions.
    """
    partitioned_df = checkpoint_to_shared_storage(
        df.repartitionByRange(*keys, order_col).withColumn(
            "_band", spark_partition_id()
        )
    )
    key_window = Window.partitionBy(*keys)
    prior_partitions = key_window.orderBy("_band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_rows = (
        Window.partitionBy(*keys, "_band")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*keys, "_band")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *keys,
            "_band",
            *(
                zero_if_null(F.sum(name).over(prior_partitions)).alias(f"{name}_before")
                for name in sum_cols
            ),
            *(F.sum(name).over(key_window).alias(f"{name}_total") for name in sum_cols),
        )
    )
    running_totals = {
        f"{name}_before": col(f"{name}_before")
        + zero_if_null(F.sum(name).over(prior_rows))
        for name in sum_cols
    }
    return (
        partitioned_df.join(offsets_df, [*keys, "_band"])
        .withColumns(running_totals)
        .drop("_band")
    )
