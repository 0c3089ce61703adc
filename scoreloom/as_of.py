"""As-of date and lookback windows for a run.

Every window is derived from a single as-of date before the query plan is built. Plans therefore contain
plain date literals, which allows predicate pushdown and makes reruns reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit

ONE_DAY = timedelta(days=1)
LOOK_BACK_MONTHS = 6


@dataclass(frozen=True)
class DateRange:
    """A range of full calendar days, inclusive at both ends."""

    first: date
    last: date

    def hold(self, column: str) -> Column:
        """Return a predicate that checks whether a date or timestamp column is within the range."""
        return (col(column) >= self.first) & (col(column) < self.last + ONE_DAY)


@dataclass(frozen=True, order=True)
class AsOf:
    """The reference date of a run. The month containing it is the run's base month."""

    day: date

    @classmethod
    def yesterday(cls) -> AsOf:
        """Return the last complete day, which scheduled runs use as their as-of date."""
        return cls(date.today() - ONE_DAY)

    @classmethod
    def parse(cls, text: str) -> AsOf:
        """Parse a date in yyyy-MM-dd format."""
        return cls(date.fromisoformat(text))

    @property
    def base_month(self) -> int:
        """The month of the as-of date, as yyyymm."""
        return self.month(0)

    def month(self, offset: int) -> int:
        """Return the month `offset` months from the base month, as yyyymm."""
        start = self.month_start(offset)
        return start.year * 100 + start.month

    def month_start(self, offset: int = 0) -> date:
        """Return the first day of the month `offset` months from the base month."""
        year, month = divmod(self.day.year * 12 + self.day.month - 1 + offset, 12)
        return date(year, month + 1, 1)

    def month_end(self, offset: int = 0) -> date:
        """Return the last day of the month `offset` months from the base month."""
        return self.month_start(offset + 1) - ONE_DAY

    def moved(self, months: int) -> date:
        """Return the as-of date shifted by whole months. A month-end date maps to a month-end date."""
        end = self.month_end(months)
        return (
            end
            if self.day == self.month_end()
            else end.replace(day=min(self.day.day, end.day))
        )

    def last_months(self, months: int) -> DateRange:
        """Return the range covering the last `months` full calendar months before the base month."""
        return DateRange(self.month_start(-months), self.month_end(-1))

    @property
    def recent_days(self) -> DateRange:
        """The window for behavioural features: from six months before the as-of date to the previous month end."""
        return DateRange(self.moved(-LOOK_BACK_MONTHS), self.month_end(-1))

    def looks_back_on(self, column: str) -> Column:
        """Return a predicate for timestamps in the six-month lookback window ending at 00:00 on the as-of date."""
        return col(column).between(self.moved(-LOOK_BACK_MONTHS), self.day)


# Default as-of date for named queries.
DEFAULT_AS_OF = AsOf(date(2025, 7, 3))


def cross_join_as_of_dates(df: DataFrame, as_of_dates: Sequence[AsOf]) -> DataFrame:
    """Repeat each row per as-of date, adding an `as_of` date column, so that one scan serves multiple months."""
    date_literals = [lit(as_of.day) for as_of in as_of_dates]
    return df.withColumn(
        "as_of",
        date_literals[0] if len(date_literals) == 1 else explode(array(*date_literals)),
    )
