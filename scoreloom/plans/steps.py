"""The four steps of the monthly batch.

A step yields groups of tasks. Each task writes one table and is named after it; tasks within a group are
independent. Each step reads the source tables and the outputs of upstream steps.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from scoreloom.as_of import AsOf
from scoreloom.features.assembly import FEATURE_BLOCKS, feature_set, with_inactive_flag
from scoreloom.features.inputs import FeatureInputs
from scoreloom.features.limits import yearly_balances
from scoreloom.identity.persons import PERSON_KEY, get_person_user_pairs
from scoreloom.operators.joins import lookup
from scoreloom.plans.run_log import RunLog
from scoreloom.pools.target import product_pools, target_pool
from scoreloom.scoring.cards import Scorecards
from scoreloom.scoring.reasons import ENGLISH, ReasonLocale
from scoreloom.scoring.results import build_score_results
from scoreloom.sources.catalog import Sources
from scoreloom.sources.files import work_folder
from scoreloom.sources.store import TableStore
from scoreloom.sources.warehouse import Warehouse

# Output tables of the steps.
POOL_TABLE = "target_pool"
USER_MAP_TABLE = "person_user_map"
FEATURES_TABLE = "feature_set"
TAGGED_FEATURES_TABLE = "tagged_features"
SCORES_TABLE = "scores"

# Maps each published table to its permanent history table. Each also gets a snapshot per run month.
HISTORY_TABLES = {
    TAGGED_FEATURES_TABLE: "tagged_feature_history",
    SCORES_TABLE: "score_history",
}

# Base tables that `FeatureInputs` shares across blocks, each stored under its own name. The inactive tag needs a subset.
BALANCE_BASE_TABLES = ("people", "bnpl_months", "credit_months")
SHARED_BASE_TABLES = (*BALANCE_BASE_TABLES, "payments", "parking")

# This base table is not filtered to the pool. Its files are sorted by feed so that readers can skip other feeds' pages.
FEED_EXTRACT_TABLE = "minor_feeds"

# Base tables and blocks that depend on `wallet_txns`. Late-arriving transactions affect only these.
WALLET_TABLES = (
    "payments",
    "block_transactions",
    "block_services",
    "block_gaming",
    "block_borrowing",
)

Tasks = dict[str, Callable[[], None]]


@dataclass(frozen=True)
class Batch:
    """Shared context for one month's steps. `run_month` names the snapshots, and `run_id` stamps all tables."""

    src: Sources
    store: TableStore
    as_of: AsOf
    run_month: int
    run_id: str | None = None
    wording: ReasonLocale = ENGLISH

    def table(self, name: str, build: Callable[[], DataFrame]) -> Tasks:
        """Return a task that overwrites a table with the result of `build`."""
        return {name: lambda: self.store.replace(name, build(), self.run_id)}

    def publication(
        self, table: str, build: Callable[[], DataFrame], months: Sequence[int] = ()
    ) -> Iterator[Tasks]:
        """Yield tasks that write a table's snapshot without the person key, then copy it to the history table.

        Overwrites the history partitions present in the snapshot, plus those in `months` even if they have no new rows.
        """
        store = self.store
        snapshot = snapshot_name(table, self.run_month)
        history = HISTORY_TABLES[table]
        yield self.table(snapshot, lambda: build().drop(PERSON_KEY))
        publish = partial(
            store.replace_partitions,
            history,
            column="base_month",
            stamp=self.run_id,
            cleared=months,
        )
        yield {history: lambda: publish(store.read(snapshot))}

    def scored(self, features: DataFrame) -> DataFrame:
        """Score tagged feature rows with the current scorecards."""
        return build_score_results(
            features, Scorecards.load(self.src["scorecards"]), self.wording
        )

    def feature_inputs(self, bases: Iterable[str]) -> FeatureInputs:
        """Return feature inputs backed by the given stored base tables."""
        return FeatureInputs(
            self.src, self.as_of, {name: self.store.read(name) for name in bases}
        )


@dataclass(frozen=True)
class Step:
    """A batch step and its required input tables."""

    name: str
    needs: tuple[str, ...]
    plan: Callable[[Batch], Iterator[Tasks]]

    def tasks(self, batch: Batch) -> Iterator[Tasks]:
        """Return the step's task groups. Each group must finish before the next is requested."""
        for table in self.needs:
            batch.store.require(table)
        return self.plan(batch)


def snapshot_name(table: str, run_month: int) -> str:
    """Return the name of a table's snapshot for a run month."""
    return f"{table}_{run_month}"


def copy_to_warehouse(store: TableStore, run_month: int, warehouse: Warehouse) -> None:
    """Copy a run month's published tables to a warehouse, overwriting its snapshots and their months in history."""
    snapshots = {
        table: store.read(snapshot_name(table, run_month)) for table in HISTORY_TABLES
    }
    for table, df in snapshots.items():
        snapshot = snapshot_name(table, run_month)
        as_of = RunLog(store, run_month).as_of(store.stamp(snapshot))
        warehouse.replace(snapshot, df)
        warehouse.replace(
            HISTORY_TABLES[table],
            df,
            by="base_month",
            cleared=[as_of.base_month] if as_of else [],
        )


def build_pool(
    src: Sources,
    store: TableStore,
    as_ofs: Sequence[AsOf],
    publish: Callable[[DataFrame], None],
) -> None:
    """Build the target pool for the given as-of dates and pass it to `publish`.

    The product pools are expensive and read twice, so they are materialized in a temporary folder.
    """
    pools = product_pools(src, as_ofs)
    with work_folder(store.spark, "product-pools") as folder:
        pools.write.partitionBy("product").parquet(f"{folder}/pools")
        publish(
            target_pool(
                store.spark.read.schema(pools.schema).parquet(f"{folder}/pools")
            )
        )


def base_tasks(batch: Batch, bases: Sequence[str]) -> Iterator[Tasks]:
    """Yield tasks that store the person-user pairs of persons in the pool, then the other bases filtered to them."""
    read = batch.store.read
    yield batch.table(
        "people",
        lambda: lookup(
            read(USER_MAP_TABLE),
            read(POOL_TABLE).select(PERSON_KEY).distinct(),
            [PERSON_KEY],
        ),
    )
    inputs = batch.feature_inputs(["people"])
    tasks = {}

    def build_base_table(name: str) -> DataFrame:
        df = getattr(inputs, name)
        return df.sortWithinPartitions("feed") if name == FEED_EXTRACT_TABLE else df

    for name in bases:
        if name != "people":
            tasks |= batch.table(name, partial(build_base_table, name))
    yield tasks


def _pool_tasks(batch: Batch) -> Iterator[Tasks]:
    publish = partial(batch.store.replace, POOL_TABLE, stamp=batch.run_id)
    yield {
        POOL_TABLE: lambda: build_pool(batch.src, batch.store, [batch.as_of], publish),
        **batch.table(USER_MAP_TABLE, lambda: get_person_user_pairs(batch.src)),
    }


def _feature_tasks(batch: Batch) -> Iterator[Tasks]:
    bases = (*SHARED_BASE_TABLES, FEED_EXTRACT_TABLE)
    yield from base_tasks(batch, bases)
    # Fall back to the source feed so that a month stored without the extract can still be restated.
    stored_bases = (
        bases if batch.store.exists(FEED_EXTRACT_TABLE) else SHARED_BASE_TABLES
    )
    read, inputs, block_tasks = batch.store.read, batch.feature_inputs(stored_bases), {}
    for name, build_block in FEATURE_BLOCKS.items():
        block_tasks |= batch.table(f"block_{name}", partial(build_block, inputs))
    yield block_tasks
    yield batch.table(
        FEATURES_TABLE, lambda: feature_set(read(POOL_TABLE), map(read, block_tasks))
    )


def _tag_tasks(batch: Batch) -> Iterator[Tasks]:
    read = batch.store.read
    inputs = batch.feature_inputs(BALANCE_BASE_TABLES)
    yield batch.table(
        TAGGED_FEATURES_TABLE,
        lambda: with_inactive_flag(read(FEATURES_TABLE), yearly_balances(inputs)),
    )
    yield from batch.publication(
        TAGGED_FEATURES_TABLE,
        lambda: read(TAGGED_FEATURES_TABLE),
        [batch.as_of.base_month],
    )


def _score_tasks(batch: Batch) -> Iterator[Tasks]:
    read = batch.store.read
    yield batch.table(SCORES_TABLE, lambda: batch.scored(read(TAGGED_FEATURES_TABLE)))
    yield from batch.publication(
        SCORES_TABLE, lambda: read(SCORES_TABLE), [batch.as_of.base_month]
    )


STEPS = (
    Step("target_pool", (), _pool_tasks),
    Step("feature_set", (POOL_TABLE, USER_MAP_TABLE), _feature_tasks),
    Step("inactive_tag", (FEATURES_TABLE, *BALANCE_BASE_TABLES), _tag_tasks),
    Step("score", (TAGGED_FEATURES_TABLE,), _score_tasks),
)
STEP_NAMES = tuple(step.name for step in STEPS)
