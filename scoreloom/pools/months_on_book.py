"""Months-on-book bands and the correction that prevents downgrades to a lower band."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

from scoreloom.functions.dates import month_index
from scoreloom.functions.numbers import bucketize

# Band labels, and the inclusive lower bound of each band after the first.
MOB_GROUPS = ("0", "1-6", "7-12", "12+")
MOB_GROUP_LOWER_BOUNDS = (1, 7, 13)


def mob_group(mob: Column) -> Column:
    """Return the band label for a months-on-book value."""
    return bucketize(mob, MOB_GROUP_LOWER_BOUNDS, MOB_GROUPS)


def with_corrected_mob(df: DataFrame, key: str) -> DataFrame:
    """Add `corrected_mob` to a DataFrame with one row per key and `base_month`.

    If `mob` falls into a lower band than in the previous month, as when an old account leaves the books,
    use the previous value plus the elapsed months. Nulls stay null and leave the next month uncorrected.

    Each month depends on the previous corrected value, so this uses a fold rather than a window function.
    It runs over an array with one element per calendar month.
    """

    def get_band_index(mob: Column) -> Column:
        return bucketize(mob, MOB_GROUP_LOWER_BOUNDS, range(len(MOB_GROUPS)))

    def append_corrected_mob(acc: Column, row: Column) -> Column:
        previous = try_element_at(acc, lit(-1))
        index = month_index(row.base_month)
        rolled_forward_mob = previous.mob + index - previous["index"]
        mob = when(
            get_band_index(row.mob) < get_band_index(previous.mob), rolled_forward_mob
        ).otherwise(row.mob)
        return array_append(acc, struct(index.alias("index"), mob.alias("mob")))

    month_struct = struct(
        "base_month", *(name for name in df.columns if name not in (key, "base_month"))
    )
    empty_array = array().cast("array<struct<index: int, mob: int>>")
    return (
        df.groupBy(key)
        .agg(sort_array(collect_list(month_struct)).alias("given"))
        .withColumn("corrected", aggregate("given", empty_array, append_corrected_mob))
        .select(key, inline(arrays_zip("given", "corrected")))
        .select(key, "given.*", col("corrected.mob").alias("corrected_mob"))
    )
