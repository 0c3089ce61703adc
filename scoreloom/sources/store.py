"""Parquet result tables with atomic writes.

Spark's overwrite mode deletes existing data before the write completes, so a crash can lose a month of history.
Instead, each write goes to a new folder and is then committed by publishing a small manifest of the table's
current folders. Nothing is ever deleted: `retired_folders` lists the folders a retention job can remove.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from scoreloom.operators.joins import union_all
from scoreloom.operators.series import get_latest_per_key
from scoreloom.sources.catalog import MissingTableError
from scoreloom.sources.files import SharedPath, VersionedDocument, new_scratch_path

Stamp = str | int | None

# Upserted batches of similar size are compacted into one folder once there are this many.
COMPACTION_FOLDER_THRESHOLD = 4

_PARTITION_COLUMN = "stored_part"


class TableStore:
    """A collection of named tables under one root folder. Each table supports a single writer at a time.

    Every write may include a `stamp`, such as a run or batch id, which is committed together with the data.
    A retried job can use it to check whether its write was already committed.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Open the store at `root`, or an empty one in the session's shared folder."""
        self.spark = spark
        self.root = (
            SharedPath(spark, root) if root else new_scratch_path(spark, "tables")
        )

    def exists(self, name: str) -> bool:
        """Return whether the table has been committed and all of its folders still exist."""
        metadata = self._manifest(name).read()
        return metadata is not None and all(
            (self.root / path).exists() for path in metadata["folders"].values()
        )

    def require(self, name: str) -> None:
        """Raise `MissingTableError` if the table does not exist."""
        if not self.exists(name):
            raise MissingTableError(
                f"table '{name}' is missing from {self.root}; run the step that writes it first"
            )

    def stamp(self, name: str) -> Stamp:
        """Return the stamp of the table's latest commit."""
        return (self._manifest(name).read() or {}).get("stamp")

    def read(
        self,
        name: str,
        *,
        parts: Iterable[int | str] | None = None,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current snapshot of the table, isolated from later writes.

        `parts` selects which partitions of a partitioned table to read. `only` filters an upserted table to
        the keys present in that DataFrame, and is applied before batches are merged.
        """
        self.require(name)
        metadata = self._manifest(name).read()
        folders = metadata["folders"]
        keys = metadata["layout"].get("keys")
        selected_partitions = (
            folders if parts is None else {str(partition) for partition in parts}
        )
        paths = [
            f"{self.root}/{path}"
            for partition, path in folders.items()
            if partition in selected_partitions
        ]
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        if not keys:
            return reader.parquet(*paths)
        return _get_latest_rows([reader.parquet(path) for path in paths], keys, only)

    def replace(self, name: str, df: DataFrame, stamp: Stamp = None) -> None:
        """Create or fully overwrite the table."""
        self._point_at(name, df, self._write(name, df), stamp)

    def replace_each(self, prefix: str, df: DataFrame, column: str) -> list[str]:
        """Overwrite one `<prefix>_<value>` table per value of `column` in a single pass, and return their names."""
        table_paths = {
            f"{prefix}_{value}": path
            for value, path in self._write_parts(prefix, df, column).items()
        }
        for name, path in table_paths.items():
            self._point_at(name, df, path)
        return list(table_paths)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        column: str,
        stamp: Stamp = None,
        cleared: Iterable[int | str] = (),
    ) -> None:
        """Overwrite the partition for each value of `column` in `df`, creating the table if needed.

        Other partitions are neither read nor rewritten. Existing rows in the `cleared` partitions are removed
        even if `df` has no rows for them.
        """
        manifest = self._manifest(name)
        layout = {"partitioned_by": column}
        folders = _get_compatible_folders(name, manifest.read(), df, layout)
        for partition in cleared:
            folders.pop(str(partition), None)
        manifest.publish(
            _build_table_metadata(
                df, folders | self._write_parts(name, df, column), layout, stamp
            )
        )

    def upsert(
        self, name: str, batch: DataFrame, keys: Sequence[str], stamp: Stamp = None
    ) -> None:
        """Upsert a batch that has one row per key, creating the table if needed.

        This is merge-on-read: only the batch is written, and readers take the latest row per key. A folder is
        compacted with newer ones only once their combined size reaches its own. Small batches therefore do not
        rewrite a large table, and both the folder count and write amplification grow logarithmically.
        """
        manifest = self._manifest(name)
        layout = {"keys": list(keys)}
        folders = _get_compatible_folders(name, manifest.read(), batch, layout)
        folders[str(len(folders))] = self._write(name, batch)
        manifest.publish(_build_table_metadata(batch, folders, layout, stamp))
        sizes = [(self.root / path).size() for path in folders.values()]
        compactable_indices = [
            i
            for i in range(len(sizes) - COMPACTION_FOLDER_THRESHOLD + 1)
            if sizes[i] <= sum(sizes[i + 1 :])
        ]
        if compactable_indices:
            compacted_path = self._write(
                name, self.read(name, parts=range(compactable_indices[0], len(folders)))
            )
            paths = [*list(folders.values())[: compactable_indices[0]], compacted_path]
            manifest.publish(
                _build_table_metadata(
                    batch, {str(i): path for i, path in enumerate(paths)}, layout, stamp
                )
            )

    def retired_folders(self) -> list[str]:
        """List data folders that no table references. Call only while no job is writing to the store."""
        names = self.root.names()
        manifests = filter(None, (self._manifest(name).read() for name in names))
        referenced = {
            path.split(f"/{_PARTITION_COLUMN}=")[0]
            for metadata in manifests
            for path in metadata["folders"].values()
        }
        data_paths = (
            f"{name}/data/{write_id}"
            for name in names
            for write_id in (self.root / f"{name}/data").names()
        )
        return [f"{self.root}/{path}" for path in data_paths if path not in referenced]

    def _manifest(self, name: str) -> VersionedDocument:
        return VersionedDocument(self.root / f"{name}/manifest")

    def _point_at(
        self, name: str, df: DataFrame, path: str, stamp: Stamp = None
    ) -> None:
        manifest = self._manifest(name)
        manifest.read()
        manifest.publish(_build_table_metadata(df, {"all": path}, {}, stamp))

    def _write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        path = f"{name}/data/{uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(f"{self.root}/{path}")
        return path

    def _write_parts(self, name: str, df: DataFrame, column: str) -> dict[str, str]:
        """Write one folder per partition value. There is no shuffle, so a large month is not a bottleneck."""
        path = self._write(
            name, df.withColumn(_PARTITION_COLUMN, col(column)), [_PARTITION_COLUMN]
        )
        return {
            folder.removeprefix(f"{_PARTITION_COLUMN}="): f"{path}/{folder}"
            for folder in (self.root / path).names()
        }


def _get_latest_rows(
    batches: Sequence[DataFrame], keys: Sequence[str], only: DataFrame | None
) -> DataFrame:
    """Return each key's row from the latest batch containing it. The large base batch is only filtered."""
    if only is not None:
        batches = [
            batch.join(only, keys, "left_semi").select(batch.columns)
            for batch in batches
        ]
    base, *deltas = batches
    if not deltas:
        return base
    changes = union_all(
        batch.withColumn("_batch", lit(i)) for i, batch in enumerate(deltas)
    )
    return (
        get_latest_per_key(changes, keys, ["_batch"])
        .drop("_batch")
        .unionByName(base.join(changes, keys, "left_anti"))
    )


def _build_table_metadata(
    df: DataFrame, folders: dict[str, str], layout: dict, stamp: Stamp
) -> dict:
    return {
        "schema": df.schema.jsonValue(),
        "folders": folders,
        "layout": layout,
        "stamp": stamp,
    }


def _get_compatible_folders(
    name: str, metadata: dict | None, df: DataFrame, layout: dict
) -> dict[str, str]:
    """Validate layout and schema, then return the table's folders. `df` may add columns but not drop or retype any."""
    if metadata is None:
        return {}
    if metadata["layout"] != layout:
        raise ValueError(
            f"table '{name}' has the layout {metadata['layout']}, not {layout}"
        )
    stored_columns = {
        (field.name, field.dataType.simpleString())
        for field in StructType.fromJson(metadata["schema"])
    }
    if missing_columns := stored_columns - set(df.dtypes):
        raise ValueError(
            f"rows for table '{name}' lack the stored columns {sorted(missing_columns)}"
        )
    return metadata["folders"]
