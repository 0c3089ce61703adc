"""Exact Hamming distance matching of 64-bit fingerprints at small thresholds, using the pigeonring principle.

Split the bits into a ring of m segments. If two fingerprints differ in at most d bits, there is a start segment
from which every chain of l consecutive segments differs in at most l * d / m bits (Qin and Xiao, "Pigeonring: A
Principle for Faster Thresholded Similarity Search", 2018). With m = 2d + 1 the first two segments of that chain must
match exactly, so they serve as a shuffle key. Longer chains prune a bucket's candidate pairs before the full check.

Oversized buckets are neither truncated nor compared exhaustively. Their members differ only in the bits outside
the bucket key, so those bits form a new ring that is used to split the bucket recursively.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, collect_set, inline, lit, size

from scoreloom.functions.literals import complex_literal
from scoreloom.llm.batches import lengths_to_offsets, offsets_to_parent_indices
from scoreloom.operators.joins import union_all
from scoreloom.sources.files import checkpoint_to_shared_storage

_FINGERPRINT_BITS = 64
_BUCKET_COLUMNS = ["start", "key"]


class RingStart(NamedTuple):
    """A ring start position: the mask of bits that must be `equal`, and each longer chain's mask and threshold."""

    equal: int
    chains: list[tuple[int, int]]


def build_ring_starts(equal_mask: int, max_distance: int) -> list[RingStart]:
    """Return the start positions of the ring formed by the bits outside `equal_mask`."""
    free_bits = [
        1 << bit for bit in range(_FINGERPRINT_BITS) if not equal_mask >> bit & 1
    ]
    num_segments = 2 * max_distance + 1
    segments = [
        sum(
            free_bits[
                i
                * len(free_bits)
                // num_segments : (i + 1)
                * len(free_bits)
                // num_segments
            ]
        )
        for i in range(num_segments)
    ]
    starts = []
    for start_index in range(num_segments):
        masks = accumulate(segments[start_index:] + segments[:start_index], or_)
        chains = [
            (mask, length * max_distance // num_segments)
            for length, mask in enumerate(masks, 1)
        ]
        exact_mask = max(mask for mask, threshold in chains if threshold == 0)
        starts.append(
            RingStart(
                equal_mask | exact_mask,
                [chain for chain in chains[:-1] if chain[1] > 0],
            )
        )
    return starts


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 1024
) -> DataFrame:
    """Return edges (`node`, `neighbour`) with the same connected components as all pairs within `max_distance`.

    `fingerprints` must be unique on `fingerprint`. Each bucket yields a spanning forest, so it has fewer edges than
    members. `max_bucket_size` only controls when a bucket is split and does not affect connectivity.
    """
    if not 0 <= 2 * max_distance < _FINGERPRINT_BITS:
        raise ValueError(
            f"the distance must be at least 0 and less than {_FINGERPRINT_BITS // 2}"
        )
    # A bucket above this size has at least one free bit per segment, so splitting it always makes progress.
    max_bucket_size = max(max_bucket_size, 4**max_distance)
    starts = [RingStart(0, [])]
    oversized_starts = [0]
    finalised_members = []
    members = fingerprints.select("fingerprint", lit(0).alias("start"))
    while oversized_starts:
        rings = [[] for _ in starts]
        for parent in oversized_starts:
            for start in build_ring_starts(starts[parent].equal, max_distance):
                rings[parent].append(
                    {"start": len(starts), "equal": _to_signed_int64(start.equal)}
                )
                starts.append(start)
        ring = complex_literal(rings, "array<array<struct<start int, equal long>>>")[
            col("start")
        ]
        bucket_key = col("fingerprint").bitwiseAND(col("equal")).alias("key")
        members = members.select("fingerprint", inline(ring)).select(
            "start", bucket_key, "fingerprint"
        )
        oversized_buckets = checkpoint_to_shared_storage(
            members.groupBy(*_BUCKET_COLUMNS)
            .count()
            .filter(col("count") > max_bucket_size)
        )
        oversized_starts = sorted(
            oversized_buckets.agg(collect_set("start")).first()[0]
        )
        if oversized_starts:
            finalised_members.append(
                members.join(oversized_buckets, _BUCKET_COLUMNS, "left_anti")
            )
            members = checkpoint_to_shared_storage(
                members.join(oversized_buckets, _BUCKET_COLUMNS, "left_semi")
            )

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield _find_spanning_edges(batch, starts, max_distance)

    buckets = (
        union_all([*finalised_members, members])
        .groupBy(*_BUCKET_COLUMNS)
        .agg(collect_list("fingerprint").alias("members"))
    )
    return buckets.filter(size("members") > 1).mapInArrow(
        find_edges, "node long, neighbour long"
    )


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> (_FINGERPRINT_BITS - 1) << _FINGERPRINT_BITS)


def _find_spanning_edges(
    buckets: pa.RecordBatch, starts: Sequence[RingStart], max_distance: int
) -> pa.RecordBatch:
    """Find spanning forest edges by comparing members 1, 2, ... positions apart, vectorised across all buckets."""
    members = buckets["members"].flatten().to_numpy()
    offsets = lengths_to_offsets(buckets["members"].value_lengths().to_numpy())
    bucket_indices = offsets_to_parent_indices(offsets)
    masks = np.array(
        [
            [mask for mask, _ in starts[start].chains]
            for start in buckets["start"].to_pylist()
        ],
        np.uint64,
    )
    thresholds = [threshold for _, threshold in starts[-1].chains]
    roots = np.arange(len(members))
    bucket_ends = offsets[1:][bucket_indices]
    active = np.arange(len(members))
    for gap in range(1, np.diff(offsets).max()):
        active = left = active[active + gap < bucket_ends[active]]
        diff_bits = (members[left] ^ members[left + gap]).view(np.uint64)
        for chain_index, threshold in enumerate(thresholds):
            is_candidate = (
                np.bitwise_count(diff_bits & masks[bucket_indices[left], chain_index])
                <= threshold
            )
            left = left[is_candidate]
            diff_bits = diff_bits[is_candidate]
        left = left[np.bitwise_count(diff_bits) <= max_distance]
        roots = _union_pairs(roots, left, left + gap)
    is_non_root = members != members[roots]
    return pa.record_batch(
        {"node": members[is_non_root], "neighbour": members[roots[is_non_root]]}
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the given pairs and return the union-find forest with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
