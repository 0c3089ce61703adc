"""Time-zone-independent calendar arithmetic on dates, wall-clock timestamps and yyyymm months."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, hour, last_day, when, year

SECONDS_PER_DAY = 86_400

# The four six-hour parts of a day, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")


def year_month(date_col: Column | str) -> Column:
    """Return the month of a date or timestamp as a yyyymm integer."""
    return year(date_col) * 100 + F.month(date_col)


def month_index(month: Column) -> Column:
    """Convert a yyyymm month to an index in which consecutive months differ by one."""
    return (month / 100).cast("int") * 12 + month % 100 - 1


def month_from_index(index: Column) -> Column:
    """Convert a `month_index` back to a yyyymm month."""
    return (index / 12).cast("int") * 100 + index % 12 + 1


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates or timestamps."""
    return (year(end) - year(start)) * 12 + F.month(end) - F.month(start)


def add_months_preserving_month_end(date_col: Column, months: int) -> Column:
    """Shift a date by whole months. Unlike `add_months`, a month end always maps to a month end."""
    shifted = add_months(date_col, months)
    return when(date_col == last_day(date_col), last_day(shifted)).otherwise(shifted)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two wall-clock timestamps."""
    return (end - start).cast("decimal(18,6)")


def in_day_part(timestamp: Column | str, day_part: str) -> Column:
    """Check whether a timestamp falls in `day_part`, one of `DAY_PARTS`."""
    first_hour = 6 * DAY_PARTS.index(day_part)
    return hour(timestamp).between(first_hour, first_hour + 5)
