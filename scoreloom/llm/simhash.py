"""Near-duplicate document detection with SimHash (Charikar 2002; Manku et al. 2007)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, struct

from scoreloom.llm.batches import map_text_slices, select_texts
from scoreloom.llm.pigeonring import find_hamming_edges
from scoreloom.llm.row_keys import row_key, semi_join_by_row_key, anti_join_by_row_key
from scoreloom.operators.components import find_connected_components
from scoreloom.operators.joins import lookup
from scoreloom.sources.files import checkpoint_to_shared_storage

HASH_SEED = 42
_VOTE_BATCH_SIZE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of a UTF-8 text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting every occurrence of a
    shingle. ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than
    `shingle_words` is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        ),
        strict=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * votes > len(hashes)).view(np.int64).item()


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id`, `row_key` and the full-text `fingerprint` for each row. Null text is treated as empty."""

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        hashes = [
            fingerprint(text, shingle_words)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        return {
            "doc_id": batch["doc_id"],
            "row_key": batch["row_key"],
            "fingerprint": pa.array(hashes, pa.int64()),
        }

    texts = select_texts(docs, row_key(docs).alias("row_key"))
    return map_text_slices(
        texts, fingerprint_batch, "doc_id long, row_key long, fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum ID in its connected component).

    Two fingerprints are connected if their Hamming distance is at most `max_distance`. Fingerprints are
    deduplicated first, so exact copies add no search cost. Null, empty and blank texts all have fingerprint 0 and
    fall in the same group. Duplicate rows are preserved. `component_id` is null only if all IDs in the group are.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest ID is kept, with ties broken by the smallest `row_key`. A row with a null ID is kept
    only if all IDs in its group are null. Rows that share an ID across groups are handled independently.
    """
    has_min_id = col("doc_id").eqNullSafe(col("component_id")).alias("has_least_id")
    members = checkpoint_to_shared_storage(
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("root", "row_key", has_min_id)
        .count()
    )
    canonical_keys = (
        members.filter("has_least_id")
        .groupBy("root")
        .agg(F.min("row_key").alias("leader"))
    )
    is_canonical = col("row_key") == col("leader")
    duplicate_keys = checkpoint_to_shared_storage(
        lookup(members, canonical_keys, ["root"]).filter(
            ~is_canonical | (col("count") > 1)
        )
    )
    canonical_copies = semi_join_by_row_key(docs, duplicate_keys.filter(is_canonical))
    deduplicated = (
        canonical_copies.groupBy(row_key(canonical_copies))
        .agg(first(struct("*")).alias("row"))
        .select("row.*")
    )
    return anti_join_by_row_key(docs, duplicate_keys).union(deduplicated)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Fingerprint each row and add its component's minimum fingerprint (`root`) and minimum ID (`component_id`)."""
    fingerprints = checkpoint_to_shared_storage(
        compute_fingerprints(docs, shingle_words)
    )
    distinct = checkpoint_to_shared_storage(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    roots = find_connected_components(
        find_hamming_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    assignments = lookup(with_roots, component_ids, ["root"]).select(
        "fingerprint", "root", "component_id"
    )
    return lookup(fingerprints, assignments, ["fingerprint"])
