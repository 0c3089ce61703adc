"""Test the generic operators against brute-force implementations on dense random data."""

import random
from datetime import date, datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from scoreloom.operators import intervals, joins, series
from scoreloom.operators.components import find_connected_components
from scoreloom.operators.narrowing import (
    compute_column_ranges,
    downcast_numeric_columns,
)
from scoreloom.session import temporary_settings
from tests.support import assert_same_rows, collect_by_key, make_df, collect_sorted_rows

MINUTE = timedelta(seconds=60)


@pytest.fixture
def rng():
    return random.Random(5)


def generate_boundary_timestamps(rng, count):
    """Generate (key, timestamp) pairs on a 20-second grid with microsecond jitter to test minute boundaries."""
    return [
        (
            rng.choice([1, 1, 2, None]),
            datetime(2025, 1, 1)
            + timedelta(0, 20 * rng.randint(0, 150), rng.randint(-1, 1)),
        )
        for _ in range(count)
    ]


def test_recent_events_exclude_interval_boundaries(spark, rng):
    rows = generate_boundary_timestamps(rng, 300)
    events = [
        (*pair, rng.choice("ab")) for pair in generate_boundary_timestamps(rng, 120)
    ]
    flagged_df = intervals.with_recent_events(
        make_df(spark, "key int, time timestamp_ntz", rows),
        make_df(spark, "key int, time timestamp_ntz, kind string", events),
        "time",
        ["key"],
        {kind: col("kind") == kind for kind in "ab"},
        60,
    )

    def has_recent_event(kind, key, time):
        return key is not None and any(
            e == (key, e[1], kind) and time - MINUTE < e[1] < time for e in events
        )

    assert_same_rows(
        flagged_df.collect(),
        [
            (*row, has_recent_event("a", *row), has_recent_event("b", *row))
            for row in rows
        ],
    )


def test_interval_join_and_sum_deduplicate_values(spark, rng):
    rows = sorted(set(generate_boundary_timestamps(rng, 200)), key=str)
    events = [
        (*pair, rng.choice([1, 10, 100, None]))
        for pair in generate_boundary_timestamps(rng, 200)
    ]
    args = (
        make_df(spark, "key int, start timestamp_ntz", rows),
        "start",
        make_df(spark, "key int, time timestamp_ntz, amount decimal(18,2)", events),
        "time",
        ["key"],
        "amount",
        60,
    )
    amounts_by_interval = {
        (key, start): {
            amount
            for event_key, time, amount in events
            if event_key == key and start <= time <= start + MINUTE
        }
        for key, start in rows
        if key is not None
    }
    expected_values = [
        (*row, amount)
        for row, amounts in amounts_by_interval.items()
        for amount in amounts
    ]
    expected_sums = [
        (*row, sum(amounts - {None}) or None)
        for row, amounts in amounts_by_interval.items()
        if amounts
    ]
    assert_same_rows(
        intervals.join_distinct_values_within(*args).collect(), expected_values
    )
    assert_same_rows(intervals.sum_distinct_within(*args).collect(), expected_sums)


@pytest.mark.parametrize("seconds", ["id % 86400", "0"], ids=["one_day", "one_instant"])
def test_interval_sum_spreads_skewed_key_across_partitions(spark, seconds):
    timestamp_expr = (
        f"TIMESTAMP_NTZ '2025-01-01 00:00:00' + make_dt_interval(0, 0, 0, {seconds})"
    )
    skewed_df = spark.range(0, 90_000, 1, 4).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key", f"{timestamp_expr} AS start"
    )
    events_df = skewed_df.selectExpr(
        "key", "start AS time", "CAST(id % 7 AS decimal(18,2)) AS amount"
    )
    with temporary_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        sums_df = intervals.sum_distinct_within(
            skewed_df, "start", events_df, "time", ["key"], "amount", 86_400
        )
        partition_sizes = [
            size
            for _, size in sums_df.groupBy(spark_partition_id())
            .agg(F.count("amount"))
            .collect()
        ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 25_000


def test_open_amounts_respect_open_and_close_dates(spark, rng):
    days = [date(2025, 1, day) for day in range(1, 20)]
    spans = [
        (
            rng.randint(1, 3),
            rng.choice([5, 5, 70, None]),
            *rng.choices([*days, None], k=2),
        )
        for _ in range(60)
    ]
    rows = [(rng.randint(1, 4), rng.choice(days)) for _ in range(100)]

    def compute_expected_row(key, day):
        open_amounts = [
            s[1]
            for s in spans
            if s[0] == key and (s[2] or date.max) <= day < (s[3] or date.max)
        ]
        return (
            key,
            day,
            len(open_amounts),
            sum(filter(None, open_amounts)),
            sum(set(open_amounts) - {None}),
        )

    result_df = intervals.with_open_amounts(
        make_df(spark, "key int, day date", rows),
        make_df(
            spark,
            "key int, amount decimal(18,2), opened_on date, closed_on date",
            spans,
        ),
        ["key"],
        "day",
    )
    assert_same_rows(result_df.collect(), [compute_expected_row(*row) for row in rows])


def test_salted_left_join_matches_unsalted_join(spark, rng):
    parents_df = make_df(
        spark,
        "key int, parent int",
        [(rng.choice([1, 2, 3, 4, None]), n) for n in range(12)],
    )
    children_df = make_df(
        spark,
        "key int, child int",
        [(rng.choice([1, 1, 2, 9, None]), n % 900) for n in range(2000)],
    )
    expected = parents_df.join(children_df, "key", "left").collect()
    assert_same_rows(
        joins.left_join_children(parents_df, children_df, "key").collect(), expected
    )


def test_upsert_replaces_entire_rows_including_nulls(spark):
    target_df = make_df(spark, "id int, value string", [(1, "kept"), (2, "old")])
    updates_df = make_df(spark, "id int, value string", [(2, None), (3, None)])
    merged_df = joins.upsert_rows(target_df, updates_df, ["id"])
    assert collect_sorted_rows(merged_df) == [
        (1, "kept", "kept"),
        (2, None, "updated"),
        (3, None, "inserted"),
    ]
    assert collect_sorted_rows(
        joins.upsert_rows(merged_df, updates_df, ["id"]).drop("outcome")
    ) == collect_sorted_rows(merged_df.drop("outcome"))


def test_latest_per_key_treats_null_as_oldest_and_breaks_ties(spark):
    df = make_df(
        spark,
        "note string, key int, at int",
        [("z", 1, None), ("a", 1, 5), ("b", 1, 5), ("n", 2, None)],
    )
    assert collect_sorted_rows(series.get_latest_per_key(df, ["key"], ["at"])) == [
        ("b", 1, 5),
        ("n", 2, None),
    ]


def test_forward_fill_fills_gaps_within_each_key(spark):
    observed_df = make_df(
        spark,
        "key int, month int, value int",
        [(1, 202411, 7), (1, 202502, None), (2, 202503, None)],
    )
    assert collect_sorted_rows(
        series.forward_fill_months(observed_df, ["key"], "month", ["value"])
    ) == [
        (1, 202411, 7, False),
        (1, 202412, 7, True),
        (1, 202501, 7, True),
        (1, 202502, 7, False),
        (2, 202503, None, False),
    ]


def test_running_totals_continue_across_range_partitions(spark, rng):
    rows = [
        (key, value, rng.randint(0, 9))
        for key, size in {"big": 500, "small": 3}.items()
        for value in range(size)
    ]

    def sum_below(key, upper_bound):
        return sum(
            count
            for row_key, value, count in rows
            if row_key == key and value < upper_bound
        )

    counts_df = make_df(spark, "key string, value int, n int", rows)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals = series.with_running_totals(
            counts_df, ["key"], "value", ["n"]
        ).collect()
    assert_same_rows(
        totals,
        [
            (key, value, n, sum_below(key, value), sum_below(key, 999))
            for key, value, n in rows
        ],
    )


def test_connected_components_of_shuffled_chain_star_and_random_edges(spark, rng):
    chain = rng.sample(range(1000, 1300), 300)
    edges = [
        *pairwise(chain),
        *((-5, leaf) for leaf in range(2000, 2200)),
        *((rng.randint(1, 200), rng.randint(1, 200)) for _ in range(120)),
        (7777, 7777),
    ]
    expected_roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        (a, b) for a, b in edges if expected_roots[a] != expected_roots[b]
    ]:
        for a, b in unmerged_edges:
            expected_roots[a] = expected_roots[b] = min(
                expected_roots[a], expected_roots[b]
            )
    roots_df = find_connected_components(
        make_df(spark, "node long, neighbour long", edges)
    )
    assert collect_by_key(roots_df, "node", "root") == {
        node: root for node, root in expected_roots.items() if node != root
    }


def test_downcast_keeps_min_and_max_strictly_within_type_bounds(spark):
    schema = "tiny long, edge int, text string, wide long, unset int, short double, long double"
    df = make_df(
        spark,
        schema,
        [
            (-127, 127, "a", 2**31 - 1, None, "NaN", 1e39),
            (126, 0, "b", 0, None, 0.5, 0.0),
        ],
    )
    downcast_df = downcast_numeric_columns(df, compute_column_ranges(df))
    expected_types = [
        "tinyint",
        "smallint",
        "string",
        "bigint",
        "int",
        "float",
        "double",
    ]
    assert downcast_df.dtypes == list(zip(df.columns, expected_types, strict=True))
    assert_same_rows(downcast_df.collect(), df.collect())
