"""Manage directories and small metadata files on shared cluster storage."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already published the same version."""


class FileFingerprint(NamedTuple):
    """File size and modification time, used to detect that a file was replaced."""

    length: int
    modified_ms: int


class SharedPath:
    """A path on any Hadoop-compatible file system, accessed with Spark's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._text = str(path).rstrip("/")
        self._parse = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._parse(self._text)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        child = copy(self)
        child._text = f"{self._text}/{name}"
        child._path = self._parse(child._text)
        return child

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path exists and is a file."""
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        return sorted(
            name
            for name in (status.getPath().getName() for status in statuses)
            if name[0] not in "._"
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def stamp(self) -> FileFingerprint:
        """Return this file's size and modification time."""
        status = self._files.getFileStatus(self._path)
        return FileFingerprint(status.getLen(), status.getModificationTime())

    def read_bytes(self) -> bytes:
        """Read a small file as bytes."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: SharedPath) -> None:
        """Rename this file or directory without overwriting an existing target."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise ConcurrentWriteError(
                f"could not publish {target}: it was written by someone else"
            )


class VersionedDocument:
    """A small JSON document stored as numbered files, where the highest number is the current version.

    Each version is published with an atomic rename, so readers never see a partial write.
    """

    def __init__(self, directory: SharedPath) -> None:
        self._folder = directory
        self._version = 0

    def read(self) -> dict | None:
        """Return the latest version, or None if there is none. Uses exponential search to find it in logarithmic time."""
        stride = 1
        while stride:
            if self._file(self._version + stride).exists():
                self._version += stride
                stride *= 2
            else:
                stride //= 2
        return (
            json.loads(self._file(self._version).read_text()) if self._version else None
        )

    def publish(self, content: dict) -> None:
        """Publish the version after the one this instance last read or published, failing if it already exists."""
        temp_path = self._folder / f"_draft-{uuid4().hex}"
        temp_path.write_text(json.dumps(content))
        temp_path.move_to(self._file(self._version + 1))
        self._version += 1

    def _file(self, version: int) -> SharedPath:
        return self._folder / f"{version:010d}.json"


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which is the root for intermediate data.

    It may be unset only in local mode, where a temporary directory is created instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="scoreloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> SharedPath:
    """Return a unique directory path under the shared root."""
    return SharedPath(spark, f"{get_shared_root(spark)}/{label}-{uuid4().hex}")


@contextmanager
def work_folder(spark: SparkSession, label: str) -> Iterator[SharedPath]:
    """Create a scratch directory for intermediate tables and delete it on exit."""
    scratch_dir = new_scratch_path(spark, label)
    scratch_dir._files.mkdirs(scratch_dir._path)
    try:
        yield scratch_dir
    finally:
        scratch_dir._files.delete(scratch_dir._path, True)


def checkpoint_to_shared_storage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame under the shared root so that it survives executor loss."""
    spark = df.sparkSession
    root = get_shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()
