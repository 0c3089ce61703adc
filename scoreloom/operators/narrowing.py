"""Downcast numeric columns to the smallest type that fits their range."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from scoreloom.functions.numbers import null_if_nan

# Value limits for each type family, ordered from narrowest to widest.
_INTEGER_LIMITS = {
    "tinyint": np.iinfo(np.int8),
    "smallint": np.iinfo(np.int16),
    "int": np.iinfo(np.int32),
    "bigint": np.iinfo(np.int64),
}
_FLOAT_LIMITS = {"float": np.finfo(np.float32), "double": np.finfo(np.float64)}


@dataclass(frozen=True)
class ColumnRange:
    """The minimum and maximum of a numeric column, both None if it has no values."""

    name: str
    data_type: str
    least: float | None
    greatest: float | None

    @property
    def narrow_type(self) -> str:
        """The narrowest type in the column's family whose limits strictly contain the range, or else the widest."""
        if self.least is None:
            return self.data_type
        limits = _INTEGER_LIMITS if self.data_type in _INTEGER_LIMITS else _FLOAT_LIMITS
        *narrower_types, widest_type = limits
        for candidate in narrower_types:
            if float(limits[candidate].min) < self.least and self.greatest < float(
                limits[candidate].max
            ):
                return candidate
        return widest_type


def get_numeric_columns(df: DataFrame) -> dict[str, Column]:
    """Return the integer and floating-point columns keyed by name, with NaN replaced by null."""
    return {
        name: null_if_nan(name) if data_type in _FLOAT_LIMITS else col(name)
        for name, data_type in df.dtypes
        if data_type in _INTEGER_LIMITS or data_type in _FLOAT_LIMITS
    }


def compute_column_ranges(df: DataFrame) -> list[ColumnRange]:
    """Compute the minimum and maximum of every integer and floating-point column in a single pass."""
    columns = get_numeric_columns(df)
    dtypes = dict(df.dtypes)
    if not columns:
        return []
    bounds = df.agg(
        *(
            array(F.min(column), F.max(column)).alias(name)
            for name, column in columns.items()
        )
    ).first()
    return [ColumnRange(name, dtypes[name], *bounds[name]) for name in columns]


def downcast_numeric_columns(df: DataFrame, ranges: Iterable[ColumnRange]) -> DataFrame:
    """Cast the columns in `ranges` to their narrowest types, preserving other columns and the column order."""
    return df.withColumns(
        {column.name: col(column.name).cast(column.narrow_type) for column in ranges}
    )
