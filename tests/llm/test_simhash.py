"""SimHash fingerprints and near-duplicate groups match a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from scoreloom.llm.pigeonring import find_hamming_edges, build_ring_starts
from scoreloom.llm.queries import simhash_components
from scoreloom.llm.simhash import (
    fingerprint,
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from tests.llm.corpus import CLASHING_NAMES, documents, generate_text, table
from tests.support import assert_same_rows, collect_by_key

ALL_BITS = 2**64 - 1


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def is_within_hamming_distance(left, right, max_distance):
    return ((left ^ right) & ALL_BITS).bit_count() <= max_distance


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n\x0b\x0c\r",
        "One",
        "one  TWO",
        "a b c d",
        "É é x \x1c y z",
        "a b a b a b a",
        generate_text(0, 70_000),
    ],
    ids=range(8),
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode(), 3) & ALL_BITS == reference_fingerprint(text)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_pigeonring_filter_has_no_false_negatives(distance):
    starts = build_ring_starts(0, distance)
    for bits in combinations(range(64), distance):
        diff_mask = sum(1 << bit for bit in bits)
        matching_starts = (start for start in starts if not diff_mask & start.equal)
        assert any(
            all((diff_mask & mask).bit_count() <= limit for mask, limit in start.chains)
            for start in matching_starts
        )
    assert all(limit < distance for start in starts for _, limit in start.chains)


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(0, 1), (1, 40), (2, 40), (2, 1024), (3, 150)]
)
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, distance, bucket_size
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(40):
        current = rng.getrandbits(64)
        for _ in range(10):
            current ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(current)
    fingerprints |= {
        current ^ sum(1 << bit for bit in rng.sample(range(20, 64), rng.randint(2, 5)))
        for _ in range(300)
    }
    signed = [value - 2**64 * (value >> 63) for value in fingerprints]
    edges = find_hamming_edges(
        table(spark, "fingerprint long", zip(signed)), distance, bucket_size
    ).collect()
    expected_edges = [
        pair
        for pair in combinations(signed, 2)
        if is_within_hamming_distance(*pair, distance)
    ]
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(signed, expected_edges)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    other_text = generate_text(2, 100)
    rows = [
        (4, None),
        (3, ""),
        (5, " \n"),
        (7, long_text),
        (6, f"{long_text.upper()} more"),
        (8, other_text),
        (8, other_text),
    ]
    rows += [(None, other_text), (9, other_text), (9, other_text), (10, "short")]
    groups_df = find_near_duplicate_groups(documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(
        groups_df.collect(),
        zip([row[0] for row in rows], [3, 3, 3, 6, 6, 8, 8, 8, 8, 8, 10], strict=True),
    )
    deduplicated_df = remove_near_duplicates(documents(spark, rows))
    assert_same_rows(
        deduplicated_df.collect(),
        [(*rows[idx], *CLASHING_NAMES) for idx in (1, 4, 5, 10)],
    )
    assert remove_near_duplicates(documents(spark, [])).isEmpty()


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    text_a, text_b, text_c, text_d = (generate_text(seed, 100) for seed in range(4))
    rows = [
        (1, text_a),
        (1, text_b),
        (2, text_a),
        (2, text_c),
        (2, text_c.upper()),
        (None, text_d),
        (None, text_d),
    ]
    deduplicated_df = remove_near_duplicates(documents(spark, rows)).selectExpr(
        "doc_id", "lower(text)"
    )
    assert_same_rows(
        deduplicated_df.collect(),
        [(1, text_a), (1, text_b), (2, text_c), (None, text_d)],
    )


def test_query_matches_brute_force_on_samples_and_edited_copies(
    spark, tiny_dir, tmp_path
):
    texts = collect_by_key(
        spark.read.parquet(f"{tiny_dir}/documents.parquet"), "doc_id", "text"
    )
    texts |= {
        doc_id + 1000 * edits: text + " more" * edits
        for doc_id, text in texts.items()
        for edits in (1, 2, 3)
    }
    pq.write_table(
        pa.table({"doc_id": list(texts), "text": list(texts.values())}),
        tmp_path / "documents.parquet",
    )
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (src, dst)
        for src, dst in combinations(fingerprints, 2)
        if is_within_hamming_distance(fingerprints[src], fingerprints[dst], 2)
    ]
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", min(component))
        for component in reference_connected_components(fingerprints, edges)
        for doc_id in component
    }
    assert any(fingerprints[src] != fingerprints[dst] for src, dst in edges)
    assert (
        collect_by_key(
            simhash_components(spark, str(tmp_path)),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )
