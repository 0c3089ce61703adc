"""Helpers for passing full texts to vectorised Python code in size-bounded Arrow slices."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from scoreloom.session import set_defaults

SLICE_BYTES = 2 << 20
BUFFER_BYTES = 64 << 20

# Spark's default batch size suits narrow rows. Batches of full texts take tens of MB, with several off-heap copies.
TEXT_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def select_texts(
    docs: DataFrame, *extra_cols: Column | str, key: str = "doc_id"
) -> DataFrame:
    """Select `key` as a long, `text` as valid UTF-8 with nulls replaced by empty strings, and any extra columns."""
    return docs.select(
        col(key).cast("long"), _sanitize_text().alias("text"), *extra_cols
    )


def map_text_slices(
    texts: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func`, which returns a dict of output columns, to row slices with about `slice_bytes` of `text`.

    Texts are never split, so a task needs memory for one slice plus the longest text.
    """

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _slice_by_bytes(batch["text"], slice_bytes):
                yield pa.record_batch(func(batch[row_slice]))

    set_defaults(texts.sparkSession, TEXT_BATCH_SETTINGS)
    return texts.mapInArrow(
        lambda batches: buffer_batches(map_batches(batches)), schema
    )


def filter_by_text(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter rows with a vectorised `predicate`, which receives slices of texts sanitised as in `select_texts`.

    All columns are preserved. Only the texts are sent to Python, and only one boolean per row is returned.
    """

    @arrow_udf("boolean")
    def predicate_udf(texts: pa.Array) -> pa.Array:
        mask = np.zeros(len(texts), bool)
        for row_slice in _slice_by_bytes(texts, SLICE_BYTES):
            mask[row_slice] = predicate(texts[row_slice])
        return pa.array(mask)

    set_defaults(docs.sparkSession, TEXT_BATCH_SETTINGS)
    return docs.filter(predicate_udf(_sanitize_text()))


def buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer batches until they reach `BUFFER_BYTES` or the input is exhausted, then yield them unchanged.

    A worker reads and writes through one socket, which deadlocks on some kernels when both directions are full.
    Buffering the smaller of a task's input and output keeps reads and writes from overlapping.
    """
    return chain.from_iterable(
        chunk_by_size(batches, lambda batch: batch.nbytes, BUFFER_BYTES)
    )


def chunk_by_size(
    items: Iterable, size_fn: Callable[..., int], limit: int
) -> Iterator[list]:
    """Group consecutive items into chunks, yielding each as soon as its total size reaches `limit`."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def num_partitions_for(num_rows: int, rows_per_partition: int) -> int:
    """Return the number of partitions needed for `num_rows`, with a minimum of one."""
    return max(1, -(-num_rows // rows_per_partition))


def _sanitize_text() -> Column:
    return coalesce(make_valid_utf8("text"), lit(""))


def _slice_by_bytes(texts: pa.Array, slice_bytes: int) -> list[slice]:
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    split_points = np.linspace(
        0, offsets[-1], max(1, round(offsets[-1] / slice_bytes)), endpoint=False
    )
    return [
        slice(*bounds)
        for bounds in pairwise(
            np.unique([*np.searchsorted(offsets[1:], split_points), len(texts)])
        )
    ]
