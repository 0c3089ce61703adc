"""Scorecards and their reason library, loaded as model parameters.

A variable's points, reason and severity depend only on the bin its value falls into. They are precomputed
here once per bin, so a scored row only needs one small index per variable.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get

from scoreloom.functions.literals import complex_literal

BASE_VARIABLE = "basepoints"

# Values that mark a library reason as customer-facing.
CUSTOMER_FACING_VALUES = ("true", "1", "yes")

# Scorecards are embedded in the query plan, so their size is validated on load. Real ones are far below these limits.
MAX_VARIABLES = 2_000
MAX_ENTRIES_PER_VARIABLE = 500


@dataclass(frozen=True)
class Reason:
    """A customer-facing reason for one variable, with its severity."""

    code: str
    signal: str | None
    library_points: Decimal
    is_positive: bool
    severity: Decimal


@dataclass(frozen=True, eq=False)
class Variable:
    """A scorecard variable. `library` maps points to reasons, in order of first appearance."""

    card_group: str
    name: str
    card_order: int
    dimension: str | None
    bins: list[Row | None]
    library: dict[Decimal, Row]

    @classmethod
    def from_row(cls, row: Row) -> Variable:
        """Parse a row of the `scorecards` table. If several reasons have the same points, keep the last one."""
        library = {
            entry.points: entry
            for entry in row.reasons
            if entry and entry.points is not None
        }
        return cls(
            row.model_group,
            row.variable,
            row.card_order,
            row.dimension,
            row.bins,
            library,
        )

    def reason_for(self, points: Decimal) -> Reason | None:
        """Return the reason nearest to `points`, preferring the same sign; None if missing or not customer-facing."""
        if not self.library:
            return None
        nearest = min(
            self.library,
            key=lambda candidate: (
                (candidate < 0) != (points < 0),
                abs(candidate - points),
            ),
        )
        entry = self.library[nearest]
        if (
            _normalize_text(entry.customer_facing) not in CUSTOMER_FACING_VALUES
            or entry.reason_code is None
        ):
            return None
        is_positive = _normalize_text(entry.signal) == "positive"
        severity = points if is_positive else max(self.library) - points
        return Reason(entry.reason_code, entry.signal, nearest, is_positive, severity)


OutcomeKey = tuple[Variable, int | None]


@dataclass(frozen=True)
class Outcome:
    """A possible result of binning a variable: one of its bins, or no match (`bin_no` None, 0 points)."""

    variable: Variable
    bin_no: int | None
    points: Decimal
    reason: Reason | None

    @property
    def key(self) -> OutcomeKey:
        """The variable and bin that identify the outcome."""
        return self.variable, self.bin_no


class Scorecards:
    """All scorecards, with their `lines` (`variables` plus base points) and every possible outcome.

    Outcomes are identified by their index in `outcomes`, which is sorted by descending reason severity.
    """

    def __init__(self, rows: list[Row]) -> None:
        """Build the scorecards from rows with the `scorecards` schema."""
        self.lines = [Variable.from_row(row) for row in rows]
        self.variables = [line for line in self.lines if line.name != BASE_VARIABLE]
        base_bins = {
            line.card_group: line.bins[0]
            for line in self.lines
            if line.name == BASE_VARIABLE and line.bins
        }
        self.base_points = {
            line.card_group: _points_or_zero(base_bins.get(line.card_group))
            for line in self.lines
        }
        outcomes = (
            Outcome(
                variable,
                bin_no,
                _points_or_zero(entry),
                variable.reason_for(_points_or_zero(entry)),
            )
            for variable in self.variables
            for bin_no, entry in [(None, None), *enumerate(variable.bins, 1)]
        )
        self.outcomes = sorted(outcomes, key=_outcome_sort_key)

    @classmethod
    def load(cls, df: DataFrame) -> Scorecards:
        """Load a DataFrame with the `scorecards` schema, raising ValueError if it exceeds the size limits."""
        capped_arrays = {
            name: F.slice(name, 1, MAX_ENTRIES_PER_VARIABLE + 1)
            for name in ("bins", "reasons")
        }
        rows = df.withColumns(capped_arrays).take(MAX_VARIABLES + 1)
        max_array_length = max(
            (len(row[name]) for row in rows for name in capped_arrays), default=0
        )
        if len(rows) > MAX_VARIABLES or max_array_length > MAX_ENTRIES_PER_VARIABLE:
            raise ValueError(
                f"scorecards may have {MAX_VARIABLES} variables with {MAX_ENTRIES_PER_VARIABLE} bins and reasons each"
            )
        return cls(rows)

    def per_outcome(
        self, get_value: Callable[[Outcome], object], data_type: str
    ) -> Column:
        """Return an array literal with one value per outcome, for lookup by outcome index."""
        return complex_literal(
            [get_value(outcome) for outcome in self.outcomes], f"array<{data_type}>"
        )

    def per_place(
        self, get_value: Callable[[Outcome], object], data_type: str
    ) -> Column:
        """Map a row's `outcomes` to an array of values, null-padded to the length of the longest scorecard.

        Unlike `transform`, which is interpreted, this supports code generation.
        """
        values = self.per_outcome(get_value, data_type)
        array_length = max(
            [1, *(len(self.on_card(group)) for group in self.base_points)]
        )
        return array(*(values[get("outcomes", index)] for index in range(array_length)))

    def on_card(self, card_group: str) -> list[Variable]:
        """Return a scorecard's variables, in the same order as a row's `outcomes`."""
        return [
            variable for variable in self.variables if variable.card_group == card_group
        ]


def _normalize_text(text: str | None) -> str:
    return (text or "").strip().lower()


def _points_or_zero(entry: Row | None) -> Decimal:
    return entry.points if entry and entry.points is not None else Decimal(0)


def _outcome_sort_key(outcome: Outcome) -> tuple:
    severity = outcome.reason.severity if outcome.reason else 0
    return -severity, outcome.variable.card_order, outcome.variable.name
