"""Micro-batch helpers that limit task skew and keep processing cost proportional to batch size."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from scoreloom.sources.files import work_folder

# A batch's keys are grouped into KEY_CELLS equal-width buckets, then covered by at most KEY_RANGES ranges.
KEY_CELLS = 4096
KEY_RANGES = 32


def deduplicate_stream(stream: DataFrame, key: str | None = None) -> DataFrame:
    """Deduplicate a stream, however late duplicates arrive. If a unique `key` is given, state stores only that.

    On a stream, `dropDuplicates` shuffles all duplicates of a row to the one task holding its state, so each
    Arrow batch is deduplicated first. Apply filters and projections beforehand, since Spark cannot push them
    down past this step.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [key] if key else None
    )


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Materialize a micro-batch to temporary Parquet files that a plan can read repeatedly within the context.

    Caching is not enough: a second reference to the batch in a plan misses the cache and re-executes the stream's
    stateful operators. Several tasks then contend for one state store, which allows only one at a time.
    """
    spark = batch.sparkSession
    with work_folder(spark, "batch") as folder:
        batch.write.parquet(f"{folder}/rows")
        yield spark.read.schema(batch.schema).parquet(f"{folder}/rows")


@contextmanager
def cached_key_ranges(batch: DataFrame, key: str) -> Iterator[Column]:
    """Cache a micro-batch within the context, and yield a range predicate covering all of its integer keys.

    Both make it cheap to join the batch to a large table. The predicate excludes the widest gaps between keys,
    so a late row with an old key adds only its own file to a scan. Caching gives Spark the batch size, so it
    broadcasts a small batch instead of shuffling the table.
    """
    batch.persist()
    try:
        yield reduce(
            or_,
            (col(key).between(*bounds) for bounds in _compute_key_ranges(batch, key)),
            lit(False),
        )
    finally:
        batch.unpersist()


def _compute_key_ranges(batch: DataFrame, key: str) -> list[tuple[int, int]]:
    min_max_exprs = [F.min(key).alias("least"), F.max(key).alias("greatest")]
    min_key, max_key = batch.agg(*min_max_exprs).first()
    if min_key is None:
        return []
    bucket = expr(f"`{key}` DIV {(max_key - min_key) // KEY_CELLS + 1}")
    buckets = sorted(
        batch.dropna(subset=[key]).groupBy(bucket).agg(*min_max_exprs).collect()
    )
    gaps = [
        (prev.greatest, curr.least)
        for prev, curr in pairwise(buckets)
        if curr.least - prev.greatest > 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: KEY_RANGES - 1]
    bounds = sorted(
        [min_key, max_key, *(bound for gap in widest_gaps for bound in gap)]
    )
    return list(zip(bounds[::2], bounds[1::2], strict=True))
