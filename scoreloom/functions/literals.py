"""Convert small Python structures, such as model parameters, to Spark literals."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit


def complex_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal, passed to Spark as one JSON string instead of element by element."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame that can be evaluated without a Python worker."""
    return spark.tvf.inline(complex_literal(rows, f"array<struct<{schema}>>"))
