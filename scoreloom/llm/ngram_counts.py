"""Compute exact corpus counts of word n-grams and look them up for the texts that contain them.

The count table is as large as the corpus, so it is neither broadcast nor joined to individual words. Documents
are stored in blocks of about a million words. A block sends each distinct n-gram once, with its local counts,
to the shard that owns the n-gram's hash. The shard sums the counts and responds in request order, so responses
need no keys. Each n-gram costs its shard at most one entry per block, regardless of its frequency.
"""

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from scoreloom.llm.batches import (
    buffer_batches,
    to_list_array,
    map_text_slices,
    lengths_to_offsets,
)
from scoreloom.llm.words import extended, split_words_and_punctuation
from scoreloom.sources.files import checkpoint_to_shared_storage

# An n-gram is identified by its shard and this many bytes of its hash. Shards have a fixed size, so the collision
# rate is about one n-gram in 200 million regardless of corpus size. Colliding n-grams share their counts.
_KEY_BYTES = 6

# Nearly all counts are small, so each is encoded as one byte. Counts at or above this value also go in an overflow list.
_OVERFLOW_MARKER = 255
_COUNTS_SCHEMA = ", ".join(
    f"{name} struct<bytes binary, large array<long>>"
    for name in ("background", "target")
)


class NGrams(NamedTuple):
    """A block's n-grams of one order. `ids` holds the index into `hashes` of the n-gram ending at each token."""

    ids: np.ndarray
    hashes: np.ndarray


class TokenBlock:
    """A decoded row of the `build_token_blocks` output."""

    def __init__(self, row: pa.RecordBatch | pa.Table) -> None:
        self.number = row["block"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.lengths = row["lengths"][0].values.to_numpy()
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self.in_target = np.repeat(
            row["in_target"][0].values.to_numpy(zero_copy_only=False), self.lengths
        )
        self._words = NGrams(
            _decompress_tokens(row["tokens"][0].as_py()),
            row["words"][0].values.to_numpy(),
        )

    def grams(self) -> Iterator[NGrams]:
        """Yield the n-grams of order 1, 2 and so on."""
        unigrams = ngrams = self._words
        while True:
            yield ngrams
            pairs, ids = np.unique(
                self.before(ngrams.ids).astype(np.int64) << 32 | unigrams.ids,
                return_inverse=True,
            )
            ngrams = NGrams(
                ids.astype(np.int32),
                extended(
                    ngrams.hashes[pairs >> 32], unigrams.hashes[pairs & 0xFFFFFFFF]
                ),
            )

    def before(self, values: np.ndarray) -> np.ndarray:
        """Return the previous token's value for each token.

        Each document wraps around, so its end-of-document token precedes its first word. Every n-gram is therefore
        followed by a token, and its context count equals its occurrence count.
        """
        previous = np.roll(values, 1)
        previous[self.starts] = values[self.starts + self.lengths - 1]
        return previous

    def corpus_counts(
        self, ngrams: NGrams, responses: pa.Table, num_shards: int
    ) -> dict[str, np.ndarray]:
        """Decode this block's shard responses into `background` and `target` counts aligned with `ngrams.hashes`."""
        request_order = self._routed(ngrams, num_shards)[0]
        sorted_responses = responses.sort_by("shard")
        counts = {
            name: np.empty(len(request_order), np.int64)
            for name in ("background", "target")
        }
        for name, values in counts.items():
            values[request_order] = _decode_counts(sorted_responses[name])
        return counts

    def questions(self, ngrams: NGrams, num_shards: int) -> pa.RecordBatch:
        """Build one request row per shard, with the keys and local counts of the n-grams that the shard owns."""
        request_order, shard_ids, background_counts, target_counts = self._routed(
            ngrams, num_shards
        )
        distinct_shards, sizes = np.unique(shard_ids, return_counts=True)
        offsets = lengths_to_offsets(sizes)
        keys = (
            ngrams.hashes[request_order].view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]
        )
        return pa.record_batch(
            {
                "block": np.full(len(distinct_shards), self.number),
                "shard": distinct_shards,
                "keys": _to_binary_array(keys, offsets * _KEY_BYTES),
                "background": _encode_counts(background_counts[request_order], offsets),
                "target": _encode_counts(target_counts[request_order], offsets),
            }
        )

    def _routed(self, ngrams: NGrams, num_shards: int) -> tuple[np.ndarray, ...]:
        """Return the request order, shard ids and local counts. Equal small counts sort together for compression."""
        shard_ids = ngrams.hashes % num_shards
        background_counts = np.bincount(ngrams.ids, minlength=len(shard_ids))
        target_counts = np.bincount(
            ngrams.ids[self.in_target], minlength=len(shard_ids)
        )
        sort_keys = (
            shard_ids << 4
            | np.minimum(background_counts, 3) << 2
            | np.minimum(target_counts, 3)
        )
        return (
            np.sort(sort_keys << 31 | np.arange(len(sort_keys))) & 0x7FFFFFFF,
            shard_ids,
            background_counts,
            target_counts,
        )


def build_token_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenise rows of `doc_id`, `text` and `in_target` and checkpoint them as numbered blocks.

    Token 0 marks the end of a document. `size` and `target_size` are a block's total and target token counts.
    """

    def encode_block(batch: pa.RecordBatch) -> dict:
        ids, offsets, hashes = split_words_and_punctuation(batch["text"])
        # Assign token ids by word frequency to improve compression.
        ids_by_frequency = np.argsort(-np.bincount(ids), kind="stable")
        token_ids = np.argsort(ids_by_frequency).astype(np.int32) + 1
        lengths = np.diff(offsets) + 1
        block_offsets = np.array([0, len(batch)])
        return {
            "doc_ids": to_list_array(batch["doc_id"], block_offsets),
            "in_target": to_list_array(batch["in_target"], block_offsets),
            "lengths": to_list_array(lengths, block_offsets),
            "tokens": [_compress_tokens(np.insert(token_ids[ids], offsets[1:], 0))],
            "words": [np.append(0, hashes[ids_by_frequency])],
            "size": [lengths.sum()],
            "target_size": [
                lengths[batch["in_target"].to_numpy(zero_copy_only=False)].sum()
            ],
        }

    schema = (
        "doc_ids array<long>, in_target array<boolean>, lengths array<long>, tokens binary, words array<long>,"
        " size long, target_size long"
    )
    blocks = map_text_slices(texts, encode_block, schema, block_bytes)
    return checkpoint_to_shared_storage(
        blocks.withColumn("block", monotonically_increasing_id())
    )


def lookup_ngram_counts(blocks: DataFrame, order: int, num_shards: int) -> DataFrame:
    """Return corpus counts for n-grams of the given `order`, with one row per `block` and `shard` it queried.

    The `kinds` column sums to the number of distinct n-grams.
    """

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffer_batches(batches):
            for row_index in range(len(batch)):
                block = TokenBlock(batch[row_index : row_index + 1])
                yield block.questions(
                    next(islice(block.grams(), order - 1, None)), num_shards
                )

    def build_responses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if requests := list(filter(len, batches)):
            yield from _sum_shard_counts(pa.Table.from_batches(requests)).to_batches()

    return (
        blocks.mapInArrow(
            build_requests, f"block long, shard long, keys binary, {_COUNTS_SCHEMA}"
        )
        .repartitionById(num_shards, col("shard").cast("int"))
        .mapInArrow(
            build_responses, f"block long, shard long, {_COUNTS_SCHEMA}, kinds long"
        )
        .withColumn("order", lit(order))
    )


def _sum_shard_counts(requests: pa.Table) -> pa.Table:
    """Build one shard's responses by replacing each count in its requests with the total for that key."""
    packed = _flatten_binary_array(requests["keys"]).reshape(-1, _KEY_BYTES)
    keys = np.pad(packed, ((0, 0), (0, 8 - _KEY_BYTES))).view(np.int64).ravel()
    distinct_keys, key_indices = np.unique(keys, return_inverse=True)
    offsets = lengths_to_offsets(
        pc.binary_length(requests["keys"]).to_numpy() // _KEY_BYTES
    )
    totals = {
        name: _encode_counts(
            np.bincount(key_indices, _decode_counts(requests[name])).astype(np.int64)[
                key_indices
            ],
            offsets,
        )
        for name in ("background", "target")
    }
    distinct_counts = np.pad([len(distinct_keys)], (0, len(requests) - 1))
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            **totals,
            "kinds": distinct_counts,
        }
    )


def _encode_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    overflow_indices = np.flatnonzero(counts >= _OVERFLOW_MARKER)
    count_bytes = _to_binary_array(
        np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8), offsets
    )
    return pa.StructArray.from_arrays(
        [
            count_bytes,
            to_list_array(
                counts[overflow_indices], overflow_indices.searchsorted(offsets)
            ),
        ],
        ["bytes", "large"],
    )


def _decode_counts(rows: pa.ChunkedArray) -> np.ndarray:
    counts = _flatten_binary_array(pc.struct_field(rows, "bytes")).astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = pc.list_flatten(
        pc.struct_field(rows, "large")
    ).to_numpy()
    return counts


def _to_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(content.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _flatten_binary_array(rows: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_numpy()), np.uint8)


def _compress_tokens(tokens: np.ndarray) -> bytes:
    return zstandard.compress(tokens.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _decompress_tokens(compressed: bytes) -> np.ndarray:
    return np.frombuffer(
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(4, -1)
        .T.tobytes(),
        np.int32,
    )
