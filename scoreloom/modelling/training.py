"""Train/holdout splitting, and partitioning and caching of data for iterative training."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scoreloom.scoring.inputs import LABEL, ROW_KEYS, is_labelled

MIN_PARTITIONS = 8
ROWS_PER_PARTITION = 500_000


def split_by_month(history: DataFrame, train_until: int) -> tuple[DataFrame, DataFrame]:
    """Split into a training set (labelled rows through `train_until`) and a holdout set (all later rows)."""
    is_training_month = col("base_month") <= train_until
    return history.filter(is_training_month & is_labelled()), history.filter(
        ~is_training_month
    )


@contextmanager
def training_set(rows: DataFrame, row_count: int) -> Iterator[DataFrame]:
    """Yield the `features` vectors and labels, cached for the duration of the `with` block.

    Partitioning and sort order depend only on the row keys. A seeded estimator therefore samples the same rows
    regardless of the source file layout, even when a lost partition is recomputed.
    """
    num_partitions = max(MIN_PARTITIONS, math.ceil(row_count / ROWS_PER_PARTITION))
    partitioned = rows.select(*ROW_KEYS, "features", LABEL).repartition(
        num_partitions, *ROW_KEYS
    )
    cached = (
        partitioned.sortWithinPartitions(*ROW_KEYS).select("features", LABEL).persist()
    )
    try:
        yield cached
    finally:
        cached.unpersist()
