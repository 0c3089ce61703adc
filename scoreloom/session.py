"""Create and configure Spark sessions, and run jobs concurrently."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event, RLock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_WORKERS = 6

# Settings that can only be applied at session startup. Neither these nor the tuning settings affect results.
STARTUP_SETTINGS = {
    # A monthly run generates several hundred classes, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Clean up checkpoints from iterative jobs once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# Default tuning for these jobs, applied unless the cluster or the caller has set a value.
TUNING_SETTINGS = {
    # Splitting a skewed join key is worth an extra shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when runtime statistics show every build-side partition fits.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM does not JIT-compile larger methods, and wide feature projections can exceed this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Additional tuning for the monthly batch steps.
BATCH_TUNING_SETTINGS = {
    # A task holds hash tables for several consecutive aggregations, each many times larger than its compressed input.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# At planning time Spark estimates a table's size from its compressed files, but its hash table can be 30x larger.
# So only tiny tables are broadcast on static estimates; others wait for runtime shuffle statistics. The adaptive
# threshold must be low too: a step runs dozens of joins concurrently, and one process builds all their hash tables.
STATIC_BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
ADAPTIVE_BROADCAST_SETTING = "spark.sql.adaptive.autoBroadcastJoinThreshold"
BROADCAST_THRESHOLDS = {
    STATIC_BROADCAST_SETTING: "1m",
    ADAPTIVE_BROADCAST_SETTING: "10m",
}

_SETTINGS_LOCK = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("scoreloom").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, TUNING_SETTINGS)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting unless the cluster or the caller has already set it."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A lock serialises threads so each restores the previous values."""
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def batch_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune a session for large joins.

    Cluster and caller settings are preserved, except that broadcast thresholds are capped at `BROADCAST_THRESHOLDS`.
    """
    with _SETTINGS_LOCK:
        defaults = {
            key: value
            for key, value in (TUNING_SETTINGS | BATCH_TUNING_SETTINGS).items()
            if spark.conf.get(key, None) is None
        }
        with temporary_settings(spark, defaults | _resolve_broadcast_thresholds(spark)):
            yield


def _resolve_broadcast_thresholds(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap the session's thresholds at `BROADCAST_THRESHOLDS`, preserving lower values.

    As in Spark, the adaptive threshold falls back to the static threshold when unset.
    """
    static_threshold = spark.conf.get(STATIC_BROADCAST_SETTING, None)
    thresholds = {
        key: min(
            spark.conf.get(key, None) or static_threshold or max_threshold,
            max_threshold,
            key=_parse_byte_size,
        )
        for key, max_threshold in BROADCAST_THRESHOLDS.items()
    }
    return {} if set(thresholds.values()) == {static_threshold} else thresholds


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as -1, 256k or 10MB, into bytes."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)i?b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], None]],
    workers: int = DEFAULT_WORKERS,
) -> None:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    After a failure, pending actions are skipped. Running actions finish before the exception is re-raised.
    """
    stop_event = Event()

    def run_action(action: Callable[[], None]) -> None:
        try:
            if not stop_event.is_set():
                action()
        except BaseException:
            stop_event.set()
            raise

    with ThreadPoolExecutor(workers) as pool:
        try:
            futures = [
                pool.submit(inheritable_thread_target(spark)(run_action), action)
                for action in actions
            ]
            for future in futures:
                future.result()
        finally:
            stop_event.set()
