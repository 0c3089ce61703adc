"""Monetary sums, null handling, bucketing and statistics that do not depend on row order."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    nanvl,
    sqrt,
    stddev_samp,
    try_divide,
    try_multiply,
    try_sum,
    when,
)

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"
POINTS_TYPE = "decimal(12,4)"


def total(amount: Column | str) -> Column:
    """Sum monetary amounts, returning null if there are none. The cast keeps the type stable on re-aggregation."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def null_if_nan(value: Column | str) -> Column:
    """Replace NaN with null in a floating-point column."""
    return nanvl(value, lit(None))


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching (condition, value) rule."""
    (condition, value), *remaining_rules = rules
    case_expr = when(condition, value)
    for condition, value in remaining_rules:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def bucketize(
    value: Column, boundaries: Sequence[float], labels: Sequence[object]
) -> Column:
    """Map a value to its bucket label, preserving nulls.

    `boundaries` holds the inclusive lower bound of every bucket except the first.
    """
    rules = [
        (value < boundary, label)
        for boundary, label in zip(boundaries, labels[:-1], strict=True)
    ]
    return first_match([*rules, (value.isNotNull(), labels[-1])])


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide counts or monetary amounts, rounding half away from zero. Return null if the denominator is 0.

    Both operands are scaled to whole numbers first, so that rounding ties stay exact in floating point.
    """
    scaled = try_divide(
        (numerator * 10 ** (places + 2)).cast("double"),
        (denominator * 100).cast("double"),
    )
    return F.round(scaled) / 10**places


def stddev_or_zero(value: Column) -> Column:
    """Compute a group's sample standard deviation, returning 0 for a single value and null for no values."""
    return when(F.count(value) == 1, 0.0).otherwise(stddev_samp(value))


def exact_stddev(value: Column, *, to_cents: bool = False) -> Column:
    """Compute `stddev_or_zero` for counts or monetary amounts, optionally rounded half up to two decimals.

    The variance is derived from exact decimal sums, because the last bit of a running floating-point variance
    depends on row order and results ending in exactly half a cent are common. The floating-point variance
    is only a fallback for values whose squares overflow a decimal.
    """
    cents = (value * 100).cast("decimal(38,0)")
    count = F.count(value)
    sum_cents = try_sum(cents)
    squares = try_multiply(cents, cents)
    numerator = try_multiply(try_sum(squares), count) - try_multiply(
        sum_cents, sum_cents
    )
    variance = when(
        F.count(squares) == count, try_divide(numerator, count * (count - 1))
    )
    stddev_cents = coalesce(sqrt(variance), stddev_or_zero(value) * 100)
    return (F.round(stddev_cents) if to_cents else stddev_cents) / 100
