"""Replay a Parquet table through a streaming job, resuming from the job's checkpoint."""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scoreloom.sources.catalog import Sources, table_path
from scoreloom.sources.files import SharedPath
from scoreloom.streaming.target import StreamTarget

StreamJob = Callable[[DataFrame, StreamTarget], StreamingQuery]

# Aim for at least MIN_BATCHES micro-batches per table, each with at most FILES_PER_CORE files per core.
MIN_BATCHES = 3
FILES_PER_CORE = 2

# By default, Spark skips files more than a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "100000d"

# The first trigger fires immediately and the second never does, so the query can stop cleanly after one batch.
_SINGLE_BATCH_TRIGGER = {"processingTime": "100000 days"}


class SourceChangedError(RuntimeError):
    """Raised when a source change is incompatible with the stream's checkpoint."""


@dataclass(frozen=True)
class Replay:
    """A source table opened as a stream, with the target that stores a job's output and checkpoint."""

    stream: DataFrame
    target: StreamTarget

    @classmethod
    def of(cls, data_dir: str, source: str, target: StreamTarget) -> Self:
        """Open a source table as a stream.

        A folder is read in place, and files added later are picked up by the next run. A single file would yield
        only one batch, so it is split into smaller files stored with the target. If the file is replaced, its new
        rows are picked up by the next run.
        """
        spark = target.store.spark
        source_df = Sources.parquet(spark, data_dir)[source]
        path = SharedPath(spark, table_path(data_dir, source))
        splits_dir = target.folder / "pieces"
        if (
            target.folder / "progress"
        ).exists() and splits_dir.exists() != path.is_file():
            raise SourceChangedError(
                f"{path} changed between a file and a folder; stream it into a new store"
            )
        if path.is_file():
            path = _refresh_file_splits(source_df, path, splits_dir)
        num_files = len(
            spark.read.schema(source_df.schema).parquet(str(path)).inputFiles()
        )
        max_files = max(
            1,
            min(
                round(num_files / MIN_BATCHES),
                FILES_PER_CORE * spark.sparkContext.defaultParallelism,
            ),
        )
        reader = spark.readStream.schema(source_df.schema).options(
            maxFilesPerTrigger=max_files, maxFileAge=_UNLIMITED_FILE_AGE
        )
        return cls(reader.parquet(str(path)), target)

    def run(self, job: StreamJob) -> None:
        """Run a job over all unprocessed data."""
        job(self.stream, self.target).awaitTermination()

    def run_one_batch(self, job: StreamJob) -> None:
        """Run a job until it commits its next micro-batch, if any, then stop it."""
        query = job(self.stream, replace(self.target, trigger=_SINGLE_BATCH_TRIGGER))
        try:
            while query.status[
                "message"
            ] != "Waiting for next trigger" and not query.awaitTermination(0.05):
                continue
        finally:
            query.stop()


def _refresh_file_splits(
    source_df: DataFrame, source_file: SharedPath, splits_dir: SharedPath
) -> SharedPath:
    """Split a file's new rows into smaller files, one folder per version, and return a glob matching all splits.

    Each version's splits are published atomically, so a restart never sees a partial write.
    """
    file_stamp = source_file.stamp()
    splits_glob = splits_dir / "version-*"
    version_dir = splits_dir / f"version-{file_stamp.modified_ms}-{file_stamp.length}"
    if not version_dir.exists():
        new_df = source_df
        if splits_dir.names():
            existing_df = source_df.sparkSession.read.schema(source_df.schema).parquet(
                str(splits_glob)
            )
            if not existing_df.exceptAll(source_df).isEmpty():
                raise SourceChangedError(
                    f"{source_file} lost rows that a stream cannot take back; stream it into a new store"
                )
            new_df = source_df.exceptAll(existing_df)
        staging_dir = splits_dir / f"_draft-{uuid4().hex}"
        new_df.write.option(
            "maxRecordsPerFile", math.ceil(source_df.count() / MIN_BATCHES)
        ).parquet(str(staging_dir))
        staging_dir.move_to(version_dir)
    return splits_glob
