"""Revise a published month for new scorecards or late-arriving transactions without a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from scoreloom.features.assembly import POOL_COLUMNS
from scoreloom.identity.persons import PERSON_KEY
from scoreloom.plans.monthly_run import built_as_of, run_step
from scoreloom.plans.steps import FEATURES_TABLE, SCORES_TABLE, WALLET_TABLES
from scoreloom.scoring.reasons import ENGLISH, ReasonLocale
from scoreloom.sources.catalog import MissingTableError, Sources
from scoreloom.sources.store import TableStore

_KEYS = [PERSON_KEY, "user_id", "base_month"]


def rescore_month(
    store: TableStore, run_month: int, cards: DataFrame, wording: ReasonLocale = ENGLISH
) -> DataFrame:
    """Rescore the latest month's stored features with new scorecards and overwrite the published results.

    `cards` has the `scorecards` schema; no other source is needed. Returns the new results with the previous
    values in `old_score` and `old_score_bin`.
    """
    old_scores = _read_published_scores(store, run_month)
    run_step(
        "score",
        Sources.of(scorecards=cards),
        store,
        run_month=run_month,
        wording=wording,
    )
    return old_scores.join(store.read(SCORES_TABLE), _KEYS)


def restate_month(
    src: Sources, store: TableStore, run_month: int, wording: ReasonLocale = ENGLISH
) -> DataFrame:
    """Refresh the latest month from `wallet_txns` and republish its features and results.

    The pool and features that do not depend on wallet transactions are reused. The rest are rebuilt for all
    users, because one user's late refund or parking debit can affect another user. Returns each pool row's
    old and new score and bin, with the number of features that differ in `changed_features`.
    """
    old_scores = _read_published_scores(store, run_month)
    old_features = store.read(FEATURES_TABLE)
    run_step(
        "feature_set",
        src,
        store,
        run_month=run_month,
        tables=[*WALLET_TABLES, FEATURES_TABLE],
    )
    run_step("inactive_tag", src, store, run_month=run_month)
    run_step("score", src, store, run_month=run_month, wording=wording)
    feature_columns = [
        name for name in old_features.columns if name not in POOL_COLUMNS
    ]
    changed_count = expr(
        " + ".join(
            f"int(old.{name} IS DISTINCT FROM new.{name})" for name in feature_columns
        )
    )
    joined_features = (
        old_features.hint("merge")
        .alias("old")
        .join(store.read(FEATURES_TABLE).alias("new"), _KEYS)
    )
    return old_scores.join(
        store.read(SCORES_TABLE).select(*_KEYS, "score", "score_bin"), _KEYS
    ).join(
        joined_features.select(*_KEYS, changed_count.alias("changed_features")).hint(
            "merge"
        ),
        _KEYS,
    )


def _read_published_scores(store: TableStore, run_month: int) -> DataFrame:
    """Read the current scores with a sort-merge join hint, as their files are small enough to trigger a broadcast."""
    if built_as_of(store, SCORES_TABLE, run_month) is None:
        raise MissingTableError(
            f"{store.root} holds no finished run of {run_month} as its latest; run the month first"
        )
    old_columns = (col(name).alias(f"old_{name}") for name in ("score", "score_bin"))
    return store.read(SCORES_TABLE).select(*_KEYS, *old_columns).hint("merge")
