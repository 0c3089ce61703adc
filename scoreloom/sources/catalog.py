"""Access to the source tables by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoreloom.sources.schemas import SCHEMAS, conform_to_schema


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


class Sources:
    """Lazily loaded source tables, accessed by name: `sources["loans"]`.

    `load_table` maps a name to a DataFrame, so tables can come from any backend, including views that map
    different column names or codes to the declared schema.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]) -> None:
        self._open_table = load_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def parquet(cls, spark: SparkSession, data_dir: str) -> Sources:
        """Create sources that read `<data_dir>/<name>.parquet` with the declared schemas."""

        def load_table(name: str) -> DataFrame:
            path = table_path(data_dir, name)
            try:
                return spark.read.schema(SCHEMAS[name]).parquet(path)
            except AnalysisException as error:
                if error.getCondition() == "PATH_NOT_FOUND":
                    raise MissingTableError(
                        f"source table '{name}' is missing: nothing at {path}"
                    ) from None
                raise

        return cls(load_table)

    @classmethod
    def catalog(cls, spark: SparkSession, database: str) -> Sources:
        """Create sources that read the catalog tables or views `<database>.<name>`, cast to the declared schemas."""

        def load_table(name: str) -> DataFrame:
            if not spark.catalog.tableExists(f"{database}.{name}"):
                raise MissingTableError(
                    f"source table '{name}' is missing from the database {database}"
                )
            return conform_to_schema(
                spark.table(f"{database}.{name}"), StructType.fromDDL(SCHEMAS[name])
            )

        return cls(load_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> Sources:
        """Create sources from the given DataFrames, for jobs that need no other tables."""

        def load_table(name: str) -> DataFrame:
            if name not in tables:
                raise MissingTableError(
                    f"source table '{name}' is missing: no place to read it from was given"
                )
            return tables[name]

        return cls(load_table)

    def replacing(self, **overrides: DataFrame) -> Sources:
        """Return a copy with some tables overridden, e.g. to replace production scorecards with candidates."""
        return Sources(
            lambda name: overrides[name] if name in overrides else self[name]
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]
