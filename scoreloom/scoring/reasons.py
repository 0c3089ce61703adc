"""Select customer-facing reason codes for a score: two positive, two negative and one scorecard-specific."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    exists,
    get,
    sort_array,
    when,
)

from scoreloom.functions.literals import complex_literal
from scoreloom.functions.numbers import POINTS_TYPE
from scoreloom.scoring.cards import Outcome, Reason, Scorecards

# A variable must change the score by more than this many points to qualify as a top reason.
MIN_SEVERITY = 10

REASON_COLUMNS = tuple(f"reason_{slot}" for slot in range(1, 6))
SIGNAL_COLUMNS = tuple(f"signal_{slot}" for slot in range(1, 6))


@dataclass(frozen=True)
class ReasonLocale:
    """Language-specific settings for a reason library. Reasons are (code, signal) pairs."""

    opposites: Sequence[tuple[str, str]]
    fallback: tuple[str, str]
    by_card: Mapping[str, tuple[str, str]]


ENGLISH = ReasonLocale(
    opposites=(("good", "poor"), ("stable", "unstable"), ("low", "high")),
    fallback=("Overall credit and usage pattern", "negative"),
    by_card={
        "mob0": ("No active loan", "negative"),
        "mob12+": ("Loyal customer", "positive"),
        "od": ("Poor credit history", "negative"),
        "inactive": ("No active loan", "negative"),
    },
)


def with_customer_facing_reason(df: DataFrame, cards: Scorecards) -> DataFrame:
    """Filter to rows whose `outcome` has a customer-facing reason, and add that reason's attributes."""
    lookups = {
        "library_points": _lookup_reason_attribute(
            cards, lambda reason: reason.library_points, POINTS_TYPE
        ),
        "reason_code": _lookup_reason_attribute(
            cards, lambda reason: reason.code, "string"
        ),
        "signal": _lookup_reason_attribute(
            cards, lambda reason: reason.signal, "string"
        ),
        "is_positive": _lookup_reason_attribute(
            cards, lambda reason: reason.is_positive, "boolean"
        ),
        "severity": _lookup_reason_attribute(
            cards, lambda reason: reason.severity, POINTS_TYPE
        ),
    }
    customer_facing_df = df.filter(
        _lookup_reason_attribute(cards, lambda reason: True, "boolean")[col("outcome")]
    )
    return customer_facing_df.withColumns(
        {name: lookup[col("outcome")] for name, lookup in lookups.items()}
    )


def with_top_reasons(
    scored_df: DataFrame, cards: Scorecards, locale: ReasonLocale = ENGLISH
) -> DataFrame:
    """Add `reason_1` to `reason_5` and their signals to scored rows.

    Slots 1 and 2 hold the top distinct positive reasons by severity, and 3 and 4 the top negative ones. A positive
    reason is suppressed if any negative reason above `MIN_SEVERITY` contradicts it, even one that is not selected.
    Rows with no reason get the fallback. Slot 5 holds the scorecard-specific reason unless it is a duplicate.
    """
    codes = _lookup_reason_attribute(cards, lambda reason: reason.code, "string")
    signals = _lookup_reason_attribute(cards, lambda reason: reason.signal, "string")
    polarities = cards.per_outcome(_reason_polarity, "int")
    reason_ids, opposite_ids = _encode_contradictions(cards, locale)

    def select_top_two_distinct(col_name: str) -> list[Column]:
        top_outcome = get(col_name, 0)
        return [
            top_outcome,
            get(
                F.filter(
                    col_name, lambda outcome: codes[outcome] != codes[top_outcome]
                ),
                0,
            ),
        ]

    def is_uncontradicted_positive(outcome: Column) -> Column:
        return (polarities[outcome] > 0) & ~exists(
            "_against",
            lambda negative: opposite_ids[negative].eqNullSafe(reason_ids[outcome]),
        )

    selected_df = (
        scored_df.withColumn(
            "_against",
            sort_array(F.filter("outcomes", lambda outcome: polarities[outcome] < 0)),
        )
        .withColumn(
            "_in_favour", sort_array(F.filter("outcomes", is_uncontradicted_positive))
        )
        .withColumn(
            "_picks",
            array(
                *select_top_two_distinct("_in_favour"),
                *select_top_two_distinct("_against"),
            ),
        )
    )
    top_outcomes = [col("_picks")[slot] for slot in range(4)]
    has_no_reasons = top_outcomes[0].isNull() & top_outcomes[2].isNull()
    card_reason = complex_literal(dict(locale.by_card), "map<string, array<string>>")[
        col("card_group")
    ]

    def fill_slots(lookup: Column, fallback: str) -> list[Column]:
        return [
            when(has_no_reasons, fallback).otherwise(lookup[top_outcomes[0]]),
            *(lookup[outcome] for outcome in top_outcomes[1:]),
        ]

    reason_cols = fill_slots(codes, locale.fallback[0])
    signal_cols = fill_slots(signals, locale.fallback[1])
    is_new_reason = array_position(array(*reason_cols), card_reason[0]) == 0
    output_cols = [
        *reason_cols,
        when(is_new_reason, card_reason[0]),
        *signal_cols,
        when(is_new_reason, card_reason[1]),
    ]
    named_cols = zip((*REASON_COLUMNS, *SIGNAL_COLUMNS), output_cols, strict=True)
    return selected_df.select(
        *scored_df.columns, *(column.alias(name) for name, column in named_cols)
    )


def _lookup_reason_attribute(
    cards: Scorecards, getter: Callable[[Reason], object], data_type: str
) -> Column:
    return cards.per_outcome(
        lambda outcome: getter(outcome.reason) if outcome.reason else None, data_type
    )


def _reason_polarity(outcome: Outcome) -> int:
    """Return 1 for a positive reason, -1 for a negative one, or 0 if there is no reason above `MIN_SEVERITY`."""
    if outcome.reason is None or outcome.reason.severity <= MIN_SEVERITY:
        return 0
    return 1 if outcome.reason.is_positive else -1


def _encode_contradictions(
    cards: Scorecards, locale: ReasonLocale
) -> tuple[Column, Column]:
    """Build two lookups by outcome: the ID of its reason, and the ID of the reason it contradicts.

    Two multi-word reasons contradict each other if they differ only in their last words and those are antonyms.
    """
    antonyms = {
        word: antonym
        for pair in locale.opposites
        for word, antonym in (pair, pair[::-1])
    }
    tokenised_codes = {
        tuple(outcome.reason.code.split())
        for outcome in cards.outcomes
        if outcome.reason
    }
    reason_ids = {
        tokens: reason_id for reason_id, tokens in enumerate(sorted(tokenised_codes))
    }

    def get_reason_id(reason: Reason) -> int:
        return reason_ids[tuple(reason.code.split())]

    def get_opposite_id(reason: Reason) -> int | None:
        tokens = reason.code.split()
        return (
            reason_ids.get((*tokens[:-1], antonyms.get(tokens[-1])))
            if len(tokens) > 1
            else None
        )

    return _lookup_reason_attribute(
        cards, get_reason_id, "int"
    ), _lookup_reason_attribute(cards, get_opposite_id, "int")
