"""Streaming sinks with checkpointing, so that a restart neither loses nor duplicates rows."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scoreloom.session import temporary_settings
from scoreloom.sources.files import SharedPath
from scoreloom.sources.store import TableStore

# These jobs accept arbitrarily late data, so their state grows with the number of keys and must be kept on disk.
DISK_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamTarget:
    """The sink table for a single stream. The stream's checkpoint and state are stored alongside it.

    By default a stream processes all available data and stops; pass `{"processingTime": "1 minute"}` as
    `trigger` to keep it running. The session's shuffle partition count at the first start permanently sets the
    number of state partitions.
    """

    store: TableStore
    table: str
    trigger: Mapping[str, object] = field(
        default_factory=lambda: {"availableNow": True}
    )

    @property
    def folder(self) -> SharedPath:
        """The root folder for this stream's files."""
        return self.store.root / self.table

    @property
    def appended_path(self) -> str:
        """The Parquet folder that `append` writes to."""
        return f"{self.folder}/appended"

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> StreamingQuery:
        """Append rows using Spark's file sink, whose metadata log guarantees exactly-once output."""
        writer = df.writeStream.format("parquet").partitionBy(*partition_by)
        return self._start(writer.option("path", self.appended_path))

    def upsert(self, updates: DataFrame, keys: Sequence[str]) -> StreamingQuery:
        """Upsert an aggregation's updated rows. They hold full values, not deltas, so retries are idempotent."""
        return self.on_change(
            updates,
            lambda batch, batch_id: self.store.upsert(
                self.table, batch, keys, batch_id
            ),
        )

    def on_change(
        self, updates: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call `process_batch` on each batch of updates. It must be idempotent, as the last batch may be retried."""
        return self._start(
            updates.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query. It copies the session config on startup, so the overrides are needed only until then."""
        with temporary_settings(self.store.spark, DISK_STATE_SETTINGS):
            return (
                writer.option("checkpointLocation", f"{self.folder}/progress")
                .trigger(**self.trigger)
                .start()
            )
