"""Named queries that run all or part of the monthly batch and return its output table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from scoreloom.as_of import DEFAULT_AS_OF, AsOf
from scoreloom.functions.literals import create_literal_df
from scoreloom.functions.numbers import zero_if_null, total
from scoreloom.identity.persons import PERSON_KEY
from scoreloom.monitoring.outcomes import compute_exposure
from scoreloom.operators.joins import union_all
from scoreloom.plans import steps
from scoreloom.plans.monthly_run import Deadline, built_as_of, run_monthly, run_step
from scoreloom.plans.run_log import PARTIAL
from scoreloom.plans.steps import Batch
from scoreloom.scoring.results import RESULT_TYPES
from scoreloom.session import batch_settings, run_concurrently
from scoreloom.sources.catalog import Sources
from scoreloom.sources.store import TableStore

# By default, a backfill covers the default as-of date and the two preceding months.
DEFAULT_BACKFILL = tuple(AsOf(DEFAULT_AS_OF.moved(months)) for months in (-2, -1, 0))


def monthly_score_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: AsOf = DEFAULT_AS_OF,
    *,
    run_month: int | None = None,
    deadline: Deadline | None = None,
    force_rerun: bool = False,
    resume_only: bool = False,
    cards: DataFrame | None = None,
) -> DataFrame:
    """Compute each pool user's score, bin, reasons and ranks from the raw tables and write them to history.

    `cards` overrides the `scorecards` table. If there is no run to resume, return the stored scores if they match
    the requested month, or an empty DataFrame otherwise.
    """
    src = Sources.parquet(spark, data_dir)
    store = TableStore(spark, output_dir)
    if cards is not None:
        src = src.replacing(scorecards=cards)
    result = run_monthly(
        src,
        store,
        as_of,
        run_month=run_month,
        deadline=deadline,
        force_rerun=force_rerun,
        resume_only=resume_only,
    )
    if result.status == PARTIAL:
        raise TimeoutError(
            f"run {result.run_id} stopped at its deadline; call again with {store.root} to finish it"
        )
    if not store.exists(steps.SCORES_TABLE):
        types = {
            PERSON_KEY: "long",
            "user_id": "long",
            "base_month": "int",
            **RESULT_TYPES,
        }
        return create_literal_df(
            spark,
            [],
            ", ".join(f"{name} {data_type}" for name, data_type in types.items()),
        )
    return store.read(steps.SCORES_TABLE).filter(col("base_month") == as_of.base_month)


def target_pool_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """Build and store the pool of users to score, with person-level months on book and overdue days."""
    return _run_step_with_dependencies(
        "target_pool", spark, data_dir, output_dir, as_of
    ).read(steps.POOL_TABLE)


def feature_set_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """Store all 61 model features for each pool row, building the pool first if it is missing for the as-of date."""
    return _run_step_with_dependencies(
        "feature_set", spark, data_dir, output_dir, as_of
    ).read(steps.FEATURES_TABLE)


def inactive_tag_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """Flag feature rows with no borrowing for a year and write the set to history, building it first if missing."""
    return _run_step_with_dependencies(
        "inactive_tag", spark, data_dir, output_dir, as_of
    ).read(steps.TAGGED_FEATURES_TABLE)


def score_result_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute scores and reasons for the full feature history and publish them to the snapshot and history tables."""
    batch = Batch(
        Sources.parquet(spark, data_dir),
        TableStore(spark, output_dir),
        as_of,
        as_of.base_month,
    )
    results = batch.scored(batch.src["feature_history"])
    for tasks in batch.publication(steps.SCORES_TABLE, lambda: results):
        run_concurrently(spark, tasks.values())
    return batch.store.read(steps.HISTORY_TABLES[steps.SCORES_TABLE])


def target_pool_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_ofs: Sequence[AsOf] = DEFAULT_BACKFILL,
) -> DataFrame:
    """Backfill the pools for several months in one pass, overwriting their partitions in the pool history."""
    store = TableStore(spark, output_dir)
    months = [as_of.base_month for as_of in as_ofs]
    publish = partial(
        store.replace_partitions, "pool_history", column="base_month", cleared=months
    )
    with batch_settings(spark):
        steps.build_pool(Sources.parquet(spark, data_dir), store, as_ofs, publish)
    return store.read("pool_history", parts=months)


def shared_bases_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """Store the users, credit lines, credit months and payments of persons in the pool and return per-user totals."""
    src = Sources.parquet(spark, data_dir)
    store = TableStore(spark, output_dir)
    _build_missing_inputs("feature_set", src, store, as_of)
    bases = ["people", "credit_accounts", "credit_months", "payments"]
    with batch_settings(spark):
        for tasks in steps.base_tasks(
            Batch(src, store, as_of, as_of.base_month, store.stamp(steps.POOL_TABLE)),
            bases,
        ):
            run_concurrently(spark, tasks.values())
    key_columns = [PERSON_KEY, "user_id"]
    people, credit_accounts, credit_months, payments = map(store.read, bases)
    credit_totals = (
        union_all(
            [
                people,
                credit_accounts,
                credit_months.select(*key_columns, "year_month", "balance"),
            ]
        )
        .groupBy(*key_columns, lit(as_of.base_month).alias("base_month"))
        .agg(
            count("account_id").alias("credit_account_count"),
            count("year_month").alias("credit_month_count"),
            zero_if_null(total("balance")).alias("credit_balance_sum"),
        )
    )
    payment_totals = payments.groupBy("user_id").agg(
        count("*").alias("payments"), total("net_amount").alias("net")
    )
    return credit_totals.join(payment_totals, "user_id", "left").select(
        *credit_totals.columns,
        zero_if_null("payments").alias("payment_count"),
        zero_if_null("net").alias("net_amount_sum"),
    )


def exposure_by_score_bin(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: AsOf = DEFAULT_AS_OF,
) -> DataFrame:
    """Return outstanding balances by product, score bin and overdue bucket, scoring the month first if needed."""
    src = Sources.parquet(spark, data_dir)
    store = TableStore(spark, output_dir)
    if built_as_of(store, steps.SCORES_TABLE, as_of.base_month) != as_of:
        run_monthly(src, store, as_of)
    return compute_exposure(src, store.read(steps.SCORES_TABLE), as_of)


def _run_step_with_dependencies(
    name: str, spark: SparkSession, data_dir: str, output_dir: str | None, as_of: AsOf
) -> TableStore:
    src = Sources.parquet(spark, data_dir)
    store = TableStore(spark, output_dir)
    _build_missing_inputs(name, src, store, as_of)
    run_step(name, src, store, as_of)
    return store


def _build_missing_inputs(
    name: str, src: Sources, store: TableStore, as_of: AsOf
) -> None:
    """Recursively run upstream steps when a step's input tables are missing for the as-of date."""
    step_index = steps.STEP_NAMES.index(name)
    if any(
        built_as_of(store, table, as_of.base_month) != as_of
        for table in steps.STEPS[step_index].needs
    ):
        _build_missing_inputs(steps.STEP_NAMES[step_index - 1], src, store, as_of)
        run_step(steps.STEP_NAMES[step_index - 1], src, store, as_of)
