"""Build the complete scoring output for publishing."""

from pyspark.sql import DataFrame

from scoreloom.functions.numbers import POINTS_TYPE
from scoreloom.identity.persons import PERSON_KEY
from scoreloom.scoring.cards import Scorecards
from scoreloom.scoring.points import scored
from scoreloom.scoring.ranks import RANK_DIMENSIONS, with_ranks
from scoreloom.scoring.reasons import (
    ENGLISH,
    REASON_COLUMNS,
    SIGNAL_COLUMNS,
    ReasonLocale,
    with_top_reasons,
)

# The non-key output columns and their data types.
RESULT_TYPES = {
    "score": POINTS_TYPE,
    **dict.fromkeys(["score_bin", *REASON_COLUMNS, *SIGNAL_COLUMNS], "string"),
    **dict.fromkeys(RANK_DIMENSIONS, "double"),
}


def build_score_results(
    features_df: DataFrame, cards: Scorecards, locale: ReasonLocale = ENGLISH
) -> DataFrame:
    """Return the keys, score, score bin, reasons, signals and ranks for each tagged feature row."""
    key_cols = [
        name
        for name in (PERSON_KEY, "user_id", "base_month")
        if name in features_df.columns
    ]
    results_df = with_top_reasons(
        with_ranks(scored(features_df, cards), cards), cards, locale
    )
    return results_df.select(*key_cols, *RESULT_TYPES)
