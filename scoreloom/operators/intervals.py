"""Time interval joins and aggregations that avoid a per-key Cartesian product of rows and events.

For fixed-length intervals, time is split into buckets (`slot`) of that length. An interval then overlaps the end
of its starting bucket and the beginning of the next. It contains an event if and only if it contains the last
event of the former (`tail`) or the first event of the latter (`head`). Events can therefore be pre-aggregated to
two timestamps per bucket, and including the bucket in the join key spreads a hot key across partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from scoreloom.functions.numbers import MONEY_TOTAL_TYPE, zero_if_null, total
from scoreloom.operators.joins import lookup, union_all
from scoreloom.operators.series import with_running_totals


def seconds_interval(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return expr(f"INTERVAL {seconds} SECONDS")


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the index of the time bucket that contains a wall-clock timestamp."""
    return floor(
        (timestamp - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast("long") / seconds
    )


def with_recent_events(
    df: DataFrame,
    events: DataFrame,
    time_col: str,
    keys: Sequence[str],
    conditions: Mapping[str, Column],
    seconds: int,
) -> DataFrame:
    """Add a flag per condition: whether a matching event with the row's keys occurred more than 0 and less than
    `seconds` seconds before the row. `conditions` maps each flag name to a predicate on the events.
    """
    buckets_df = (
        _assign_time_buckets(events, time_col, seconds)
        .groupBy(*keys, "slot")
        .agg(
            *(
                F.max(when(cond, col("tail"))).alias(f"{name}_tail")
                for name, cond in conditions.items()
            ),
            *(
                F.min(when(cond, col("head"))).alias(f"{name}_head")
                for name, cond in conditions.items()
            ),
        )
    )
    start = col(time_col) - seconds_interval(seconds)
    end = col(time_col)
    flags = (
        coalesce(
            (col(f"{name}_tail") > start) | (col(f"{name}_head") < end), lit(False)
        ).alias(name)
        for name in conditions
    )
    probe_df = df.withColumn("slot", time_bucket(start, seconds))
    return lookup(probe_df, buckets_df, [*keys, "slot"], "left").select(
        *df.columns, *flags
    )


def join_distinct_values_within(
    df: DataFrame,
    start_col: str,
    events: DataFrame,
    time_col: str,
    keys: Sequence[str],
    value_col: str,
    seconds: int,
) -> DataFrame:
    """Join each row to the distinct values of its key's events from `start_col` to `seconds` later, inclusive."""
    is_within = (col("tail") >= col(start_col)) | (
        col("head") <= col(start_col) + seconds_interval(seconds)
    )
    return (
        df.withColumn("slot", time_bucket(col(start_col), seconds))
        .join(
            _aggregate_value_buckets(events, time_col, keys, value_col, seconds),
            [*keys, "slot"],
        )
        .filter(is_within)
        .select(*df.columns, value_col)
    )


def sum_distinct_within(
    df: DataFrame,
    start_col: str,
    events: DataFrame,
    time_col: str,
    keys: Sequence[str],
    value_col: str,
    seconds: int,
) -> DataFrame:
    """Sum each row's `join_distinct_values_within` matches in linear time, dropping unmatched rows.

    Uses a sweep line. Within a bucket, an amount counts for intervals that start at or before its `tail`, and again
    for those that start late enough to include its `head`. These boundaries become +1/-1 deltas, which are
    interleaved with the input rows and summed in time order. The running totals use equal-sized range partitions,
    so neither a hot bucket nor a hot timestamp ends up in a single task.
    """

    def make_delta(condition: Column, timestamp: Column, delta: int) -> Column:
        return when(
            condition, struct(timestamp.alias(start_col), lit(delta).alias("step"))
        )

    tail = col("tail")
    min_start_for_head = col("head") - seconds_interval(seconds)
    has_gap = coalesce(min_start_for_head > tail, lit(True))
    deltas = array(
        make_delta(tail.isNotNull(), lit(None).cast("timestamp_ntz"), 1),
        make_delta(tail.isNotNull() & has_gap, tail, -1),
        make_delta(min_start_for_head.isNotNull() & has_gap, min_start_for_head, 1),
    )
    deltas_df = _aggregate_value_buckets(
        events, time_col, keys, value_col, seconds
    ).select(*keys, "slot", value_col, inline(deltas))
    probe_df = df.dropna(subset=[*keys]).withColumns(
        {"slot": time_bucket(col(start_col), seconds), "step": lit(0)}
    )
    delta, amount = col("step"), col(value_col)
    measures = {
        "matches": delta,
        "amounts": when(amount.isNotNull(), delta),
        "summed": amount * delta,
    }
    sort_key = struct(
        start_col, (-delta).alias("turn"), xxhash64(*df.columns, value_col).alias("lot")
    )
    timeline_df = union_all(
        [deltas_df.filter(delta.isNotNull()), probe_df]
    ).withColumns({**measures, "place": sort_key})
    distinct_sum = when(col("amounts_before") > 0, col("summed_before")).cast(
        MONEY_TOTAL_TYPE
    )
    return (
        with_running_totals(timeline_df, [*keys, "slot"], "place", list(measures))
        .filter((delta == 0) & (col("matches_before") > 0))
        .select(*df.columns, distinct_sum.alias(value_col))
    )


def with_open_amounts(
    df: DataFrame, intervals: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Add the count and total amount of the intervals that are open for each row's key and date.

    An interval has an `amount` and is open from `opened_on` (inclusive) to `closed_on` (exclusive; null if never
    closed). Adds `open_count`, `open_amount` and `open_distinct_amount`, the sum of the distinct amounts.

    Intervals are converted to daily deltas and summed cumulatively by date. Each window partition holds at most
    two rows per day, however many intervals or rows a key has.
    """
    measures = {
        "open_count": "long",
        "open_amount": MONEY_TOTAL_TYPE,
        "open_distinct_amount": MONEY_TOTAL_TYPE,
    }
    probe_df = df.select(*keys, date_col).distinct().withColumn("is_asked", lit(True))
    window = Window.partitionBy(*keys).orderBy(date_col)
    balances_df = (
        union_all([_compute_daily_deltas(intervals, keys, date_col), probe_df])
        .withColumns(
            {
                name: zero_if_null(F.sum(name).over(window)).cast(dtype)
                for name, dtype in measures.items()
            }
        )
        .filter("is_asked")
        .drop("is_asked")
    )
    return lookup(df, balances_df, [*keys, date_col])


def _assign_time_buckets(events: DataFrame, time_col: str, seconds: int) -> DataFrame:
    """Emit each event twice: as a candidate `tail` of its own bucket and a candidate `head` of the previous one."""
    timestamp = col(time_col)
    null_timestamp = lit(None).cast("timestamp_ntz")
    bucket = time_bucket(timestamp, seconds)
    tail_candidate = struct(
        bucket.alias("slot"), timestamp.alias("tail"), null_timestamp.alias("head")
    )
    head_candidate = struct(
        (bucket - 1).alias("slot"),
        null_timestamp.alias("tail"),
        timestamp.alias("head"),
    )
    return events.select("*", inline(array(tail_candidate, head_candidate)))


def _aggregate_value_buckets(
    events: DataFrame, time_col: str, keys: Sequence[str], value_col: str, seconds: int
) -> DataFrame:
    grouped = _assign_time_buckets(events, time_col, seconds).groupBy(
        *keys, "slot", value_col
    )
    return grouped.agg(F.max("tail").alias("tail"), F.min("head").alias("head"))


def _compute_daily_deltas(
    intervals: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Compute the daily change in each key's open count, amount and distinct amount."""
    open_event = struct(col("opened_on").alias(date_col), lit(1).alias("step"))
    close_event = struct(col("closed_on").alias(date_col), lit(-1).alias("step"))
    is_nonempty = isnotnull("opened_on") & (
        isnull("closed_on") | (col("closed_on") > col("opened_on"))
    )
    deltas_df = (
        intervals.filter(is_nonempty)
        .select(*keys, "amount", inline(array(open_event, close_event)))
        .filter(isnotnull(date_col))
        .groupBy(*keys, "amount", date_col)
        .agg(F.sum("step").alias("step"))
        .withColumn(
            "level",
            F.sum("step").over(Window.partitionBy(*keys, "amount").orderBy(date_col)),
        )
    )
    delta = col("step")
    running_count = col("level")
    amount = col("amount")
    distinct_delta = (running_count > 0).cast("int") - (running_count - delta > 0).cast(
        "int"
    )
    return deltas_df.groupBy(*keys, date_col).agg(
        F.sum(delta).alias("open_count"),
        total(amount * delta).alias("open_amount"),
        total(amount * distinct_delta).alias("open_distinct_amount"),
    )
