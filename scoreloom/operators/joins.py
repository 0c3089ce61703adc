"""Skew-resistant joins and unions."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    count,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from scoreloom.sources.files import checkpoint_to_shared_storage

NUM_SALT_BUCKETS = 1024
BROADCAST_BYTES = 32 << 20

# Skew detection samples this fraction of the rows. A hot key's count in the sample must exceed the threshold.
SKEW_SAMPLE_FRACTION = 0.01
HOT_KEY_SAMPLE_THRESHOLD = 20


def has_hot_key(keys: DataFrame) -> bool:
    """Return whether any key, including null, has more than half the average number of rows per core.

    This is a sample-based estimate, suitable only for choosing between plans that return the same rows.
    """
    counts_df = (
        keys.sample(SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy(*keys.columns)
        .agg(count("*").alias("_draws"))
    )
    max_count, sample_size = counts_df.agg(F.max("_draws"), F.sum("_draws")).first()
    return bool(sample_size) and max_count > max(
        HOT_KEY_SAMPLE_THRESHOLD,
        sample_size / (2 * keys.sparkSession.sparkContext.defaultParallelism),
    )


def repartition_unless_skewed(
    df: DataFrame, key: str, *source_keys: DataFrame
) -> DataFrame:
    """Repartition by `key` once, so that downstream aggregations, windows and joins on it need no shuffle.

    If there is a hot key, `df` is returned unchanged and partial aggregation reduces the rows before each shuffle.
    If `df` is expensive to compute, pass `source_keys` to check instead: the source columns whose skew would carry
    over to `key`. Nulls in `source_keys` are ignored, so filter out rows with null keys first.
    """
    key_dfs = [source_df.dropna() for source_df in source_keys] or [df.select(key)]
    return df if any(map(has_hot_key, key_dfs)) else df.repartition(key)


def broadcast_if_small(side: DataFrame, row_bytes: Column | int = 32) -> DataFrame:
    """Materialize one side of a join and broadcast it if it fits in `BROADCAST_BYTES`, else hint a sort-merge join.

    Adaptive query execution (AQE) makes the same choice, but only after it has started shuffling the large side too.
    """
    checkpointed_df = checkpoint_to_shared_storage(side)
    size_bytes = checkpointed_df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return (
        broadcast(checkpointed_df)
        if size_bytes <= BROADCAST_BYTES
        else checkpointed_df.hint("merge")
    )


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one join against an aggregate that has one row per key.

    AQE splits a skewed partition only if both sides read directly from a shuffle, which an aggregate on the
    join keys does not. Adding a hash of the keys as an extra join key forces that shuffle.
    """
    key_hash = xxhash64(*keys)
    joined_df = df.withColumn("_route", key_hash).join(
        lookup_df.withColumn("_route", key_hash), ["_route", *keys], how
    )
    return joined_df.drop("_route")


def filter_to_referenced_keys(
    df: DataFrame, referencing_df: DataFrame, key: str
) -> DataFrame:
    """Filter a large table to the keys present in `referencing_df`. Either side may contain duplicate keys.

    Wrapping the distinct keys in a no-op expression forces the shuffle that AQE needs to split a skewed join.
    """
    keys_df = (
        referencing_df.select(key).distinct().select(array_max(array(key)).alias(key))
    )
    return df.join(keys_df, key, "left_semi")


def left_join_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    **aggs: tuple[Callable[..., Column], Column]
) -> DataFrame:
    """Left join each parent to all of its children, keeping parents that have none.

    AQE cannot split the right side of a left join, so the children are salted. A parent is replicated only for
    the salts assigned to its own children, so it never has more copies than output rows.
    `aggs` adds aggregates over all children of a parent, each a pair of `F.sum`, `F.min` or `F.max` and a column.
    """
    # Unlike modulo, a bitmask is non-nullable, so the join infers no null filter and both consumers share one plan.
    salted_df = children.withColumn(
        "_salt", xxhash64(*children.columns).bitwiseAND(NUM_SALT_BUCKETS - 1)
    )
    key_salts_df = (
        salted_df.groupBy(key, "_salt")
        .agg(
            count("*"),
            *(agg_func(value).alias(name) for name, (agg_func, value) in aggs.items())
        )
        .withColumns(
            {
                name: agg_func(name).over(Window.partitionBy(key))
                for name, (agg_func, _) in aggs.items()
            }
        )
        .select(key, "_salt", *aggs)
    )
    return (
        parents.join(key_salts_df, key, "left")
        .join(salted_df, [key, "_salt"], "left")
        .drop("_salt")
    )


def left_join_all(spine: DataFrame, dfs: Iterable[DataFrame], key: str) -> DataFrame:
    """Left join DataFrames with at most one row per key onto `spine`. Each input is shuffled at most once."""
    return reduce(lambda acc, df: acc.join(df, key, "left"), dfs, spine)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def upsert_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `source` into `target`, replacing matched rows entirely (nulls included) and inserting new keys.

    Both sides must have one row per key. The `outcome` column is 'updated', 'inserted' or 'kept'.
    """
    values = struct(*(name for name in source.columns if name not in keys))
    joined_df = target.select(*keys, values.alias("old")).join(
        source.select(*keys, values.alias("new")), [*keys], "full"
    )
    outcome = (
        when(isnull("new"), "kept").when(isnull("old"), "inserted").otherwise("updated")
    )
    merged_df = joined_df.select(
        *keys, coalesce("new", "old").alias("row"), outcome.alias("outcome")
    )
    return merged_df.select(*keys, "row.*", "outcome")
