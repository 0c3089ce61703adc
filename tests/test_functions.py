"""Tests for the date, numeric and string parsing functions."""

import statistics
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, to_json

from scoreloom.as_of import AsOf, DateRange
from scoreloom.functions import parsing
from scoreloom.functions.dates import (
    add_months_preserving_month_end,
    month_from_index,
    month_index,
    seconds_between,
)
from scoreloom.functions.numbers import bucketize, exact_stddev, rounded_ratio
from tests.support import JULY_3, collect_by_key, make_df


def applied(spark, column_func, data_type, values):
    df = make_df(spark, f"place int, value {data_type}", enumerate(values))
    results = collect_by_key(
        df.withColumn("value", column_func(col("value"))), "place", "value"
    )
    return {value: results[index] for index, value in enumerate(values)}


@pytest.mark.parametrize(
    ("day", "months", "moved"),
    [
        ("2025-07-03", -6, "2025-01-03"),
        ("2025-06-30", -6, "2024-12-31"),
        ("2025-05-30", -3, "2025-02-28"),
        ("2025-05-30", -2, "2025-03-30"),
        ("2024-02-28", 1, "2024-03-28"),
        ("2025-02-28", -12, "2024-02-29"),
    ],
)
def test_adding_months_preserves_month_end_in_python_and_spark(
    spark, day, months, moved
):
    assert AsOf.parse(day).moved(months) == date.fromisoformat(moved)
    spark_result = applied(
        spark,
        lambda value: add_months_preserving_month_end(value, months),
        "date",
        [day],
    )
    assert spark_result == {day: date.fromisoformat(moved)}


def test_as_of_months_and_date_ranges():
    assert (JULY_3.base_month, JULY_3.month(-7), JULY_3.month(6)) == (
        202507,
        202412,
        202601,
    )
    assert JULY_3.last_months(24) == DateRange(date(2023, 7, 1), date(2025, 6, 30))
    assert JULY_3.recent_days == DateRange(date(2025, 1, 3), date(2025, 6, 30))


def test_lookback_window_has_inclusive_midnight_bounds(spark):
    expected = {
        "2025-01-02 23:59:59.999999": False,
        "2025-01-03 00:00:00": True,
        "2025-07-03 00:00:00": True,
        "2025-07-03 00:00:00.000001": False,
    }
    assert (
        applied(
            spark, lambda _: JULY_3.looks_back_on("value"), "timestamp_ntz", expected
        )
        == expected
    )


def test_month_index_handles_year_rollover(spark):
    expected = {202411: 202412, 202412: 202501, 202501: 202502}
    assert (
        applied(
            spark,
            lambda month: month_from_index(month_index(month) + 1),
            "int",
            expected,
        )
        == expected
    )


def test_wall_clock_differences_ignore_daylight_saving(spark):
    df = make_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [("2025-03-09 01:00:00", "2025-03-09 04:00:00.25")],
    )
    assert df.select(seconds_between(col("a"), col("b"))).first()[0] == Decimal(
        "10800.25"
    )


# The malformed inputs are synthetic.
@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            parsing.iso_day,
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-3-7", "2025-03-07 ", "0000-01-01"],
        ),
        (
            parsing.compact_day,
            {"20250307": date(2025, 3, 7)},
            ["00000000", "20250230", "2025037", "20250307\n"],
        ),
        (
            parsing.slashed_day,
            {"07/03/1979": date(1979, 3, 7)},
            ["31/02/1988", "7/3/1979", "07/03/79"],
        ),
        (
            parsing.named_month_day,
            {"07-MAR-25": date(2025, 3, 7), "07-mar-99": date(2099, 3, 7)},
            ["31-FEB-25", "7-MAR-25", "07-MRZ-25", "07-MAR-2025"],
        ),
        (
            parsing.leading_time,
            {"2025-03-09T02:30:00.5+08:00": datetime(2025, 3, 9, 2, 30)},
            [
                "2025-03-09",
                "2025-03-01 24:00:00",
                "2025-02-30 10:00:00",
                " 2025-03-09 02:30:00",
            ],
        ),
        (
            parsing.text_amount,
            {"-12.5": Decimal("-12.50"), "9" * 16: Decimal("9" * 16)},
            ["1,5", "1.234", "1e3", ".5", "+5", "9" * 17, "None"],
        ),
    ],
)
def test_parsers_accept_only_their_exact_format(spark, reader, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, "", None])
    assert applied(spark, reader, "string", expected) == expected


def test_parse_json_object_requires_single_complete_object(spark):
    # Synthetic, deliberately malformed inputs.
    malformed = [
        '{"a": "x"',
        '{"a": "x"} x',
        '{"a": "x"}, {"a": "y"}',
        '[{"a": "x"}]',
        "{'a': 'x'}",
        "null",
        "",
        None,
    ]
    expected = {' {"b": "}", "a": "x"} ': "x"} | dict.fromkeys(malformed)
    assert (
        applied(
            spark,
            lambda doc: parsing.parse_json_object(doc, ["a"])["a"],
            "string",
            expected,
        )
        == expected
    )


def test_extract_python_list_field_requires_valid_list_literal(spark):
    # Synthetic, deliberately malformed inputs.
    malformed = [
        "[{'a': 1}, {'a'",
        "{'a': 1}",
        "[{'a': 1, 'b': true}]",
        "[{'a': 1}, null]",
        None,
    ]
    expected = {
        "[{'a': 1, 'b': True}, {'a': None, 'b': \"it's true\"}, 7, {'a': '2', 'b': 'null'}]": '[1,null,null,"2"]',
        "[{'a': 1, 'a': 2.5}, {'b': 1, 'b': 1, 'a': 3}]": "[2.5,3]",
        "[]": "[]",
    } | dict.fromkeys(malformed)
    assert (
        applied(
            spark,
            lambda text: to_json(parsing.extract_python_list_field(text, "a")),
            "string",
            expected,
        )
        == expected
    )


def test_parse_first_json_object_requires_complete_array_and_ignores_later_elements(
    spark,
):
    # Synthetic, deliberately malformed inputs.
    malformed = [
        '[{"a": "x"}, {',
        '{"a": "x"}',
        '[1, {"a": "x"}]',
        '["{\\"a\\": 1}"]',
        "[]",
        None,
    ]
    expected = dict.fromkeys(
        [
            '[{"a": "x"}, {"b": 1, "b": 2}]',
            ' [ {"a": "x", "b": 1, "b": 2}, 5, null, []]',
        ],
        "x",
    )
    expected |= dict.fromkeys(malformed)
    assert (
        applied(
            spark,
            lambda text: parsing.parse_first_json_object(text, ["a"])["a"],
            "string",
            expected,
        )
        == expected
    )


def test_bucketize_lower_bound_is_inclusive(spark):
    expected = {-5: "low", 9: "low", 10: "middle", 20: "high", None: None}
    assert (
        applied(
            spark,
            lambda value: bucketize(value, [10, 20], ["low", "middle", "high"]),
            "int",
            expected,
        )
        == expected
    )


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    expected = {
        "100.50": 1.01,
        "-100.50": -1.01,
        "28.50": 0.29,
        "28.49": 0.28,
        None: None,
    }
    assert (
        applied(
            spark,
            lambda numerator: rounded_ratio(numerator, lit(100), 2),
            "decimal(18,2)",
            expected,
        )
        == expected
    )


def test_exact_stddev_handles_null_single_and_large_values(spark):
    large_values = [10**25, 3 * 10**25]
    groups = {
        "none": [None],
        "one": [7],
        "close": [10**15, 10**15 + 2, 10**15 + 4],
        "huge": large_values,
    }
    df = make_df(
        spark,
        "name string, value decimal(28,2)",
        [(name, x) for name, xs in groups.items() for x in xs],
    )
    stddevs = collect_by_key(
        df.groupBy("name").agg(exact_stddev(col("value")).alias("std")), "name", "std"
    )
    assert stddevs == {
        "none": None,
        "one": 0,
        "close": 2,
        "huge": pytest.approx(statistics.stdev(large_values)),
    }
