"""Helpers for building small test DataFrames and comparing results."""

import json
import math
from collections.abc import Iterable, Sequence
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoreloom.as_of import AsOf
from scoreloom.features.inputs import FeatureInputs
from scoreloom.functions.literals import create_literal_df
from scoreloom.sources.catalog import Sources
from scoreloom.sources.schemas import SCHEMAS

JULY_3 = AsOf.parse("2025-07-03")


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame from a DDL schema. Dates, timestamps and decimals may be passed as strings."""
    column_names = StructType.fromDDL(schema).names
    return create_literal_df(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def make_rows(column_names: str, *rows: Sequence, **defaults: object) -> list[dict]:
    """Build row dicts for `sources` from space-separated column names and shared defaults.

    Rows may omit trailing columns.
    """
    return [
        defaults | dict(zip(column_names.split(), row, strict=False)) for row in rows
    ]


def make_feed_record(
    record_id: int, feed: str, user_id: int | None, createdat: str, **fields: str
) -> dict:
    """Build an `app_feed` row with `fields` serialized as JSON in its `doc` column."""
    return {
        "record_id": record_id,
        "feed": feed,
        "user_id": user_id,
        "createdat": createdat,
        "doc": json.dumps(fields),
    }


def feature_inputs(spark: SparkSession, **tables: list[dict]) -> FeatureInputs:
    """Build feature inputs as of July 3. By default, users 1 and 2 map to person 1, and user 3 to person 3."""
    users = [{"user_id": 1, "ssn": "a"}, {"user_id": 2, "ssn": "A"}, {"user_id": 3}]
    default_tables = {
        "wallet_users": users,
        "person_registry": [{"ssn": "A", "register_based_id": 1}],
    }
    return FeatureInputs(sources(spark, **default_tables | tables), JULY_3)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the query plan that `explain` would print."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def sources(spark: SparkSession, **tables: list[dict]) -> Sources:
    """Build `Sources` from the given rows. Omitted columns are null, and omitted tables are empty."""
    return Sources(
        lambda name: create_literal_df(spark, tables.get(name, []), SCHEMAS[name])
    )


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a DataFrame into a dict that maps a unique key to one column's value, or to a tuple of several."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows), f"{key} is not unique"
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the source tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the result of a DuckDB statement."""
    columns, expected = run_sql(data_dir, statement)
    assert actual_df.columns == columns
    assert_same_rows(actual_df.collect(), expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing floats within a tolerance and other values exactly."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, wanted {wanted}"
    assert len(actual) == len(expected)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: tuple) -> list:
    def to_comparable(value: object) -> tuple:
        if isinstance(value, int | float | Decimal) and not math.isnan(value):
            return 0, round(value, 6) if isinstance(value, float) else value
        return 1, str(value)

    return [to_comparable(value) for value in row]
