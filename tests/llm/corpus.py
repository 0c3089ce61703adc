"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import assert_same_rows

# Column names that the operators use internally and that could collide with input columns.
CLASHING_NAMES = (
    "tokens documents shard page site line lines kept salt boilerplate words seed passage item_id digest refers_to"
    " block score rank ids rules license in_target statistics label fold fingerprint component_id root count _route"
    " row row_key leader keys"
).split()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with at most three partitions from a DDL schema and rows."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs, with an extra column for each name in `CLASHING_NAMES`."""
    return with_clashing_columns(table(spark, "doc_id long, text string", rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each missing column in `CLASHING_NAMES`, using the column name as its literal value."""
    return df.withColumns(
        {name: lit(name) for name in CLASHING_NAMES if name not in df.columns}
    )


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with a long-tailed word frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("aeioulmnrt"[int(digit)] for digit in str(word_id * 7))
        for word_id in word_ids
    )


def assert_matches_duckdb(
    result: DataFrame, data_dir: str, table_name: str, query: str
) -> None:
    """Assert that `result` has the same columns and rows as a DuckDB query on one Parquet table in `data_dir`."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        expected = connection.sql(query)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())
