"""Sequence packing assigns each token exactly once and uses the lowest-cost capacity that fits each sequence."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest

import corpus_pipeline
from scoreloom.llm.packing import pack_best_fit, pack_sequences, compute_sequence_costs
from scoreloom.llm.queries import sequence_packing
from tests.llm.corpus import documents, table, with_clashing_columns
from tests.support import collect_sorted_rows

# Capacity 10 has the lowest unit cost and capacity 4 the highest.
COSTS = {4: 6.0, 10: 10.0, 20: 25.0}


def make_lengths_df(spark, rows):
    return with_clashing_columns(table(spark, "doc_id long, tokens long", rows))


def reference_best_fit(sizes, costs):
    open_bins, assignments = [], []
    for size in sizes:
        candidates = [
            (capacity - load, n)
            for n, (capacity, load) in enumerate(open_bins)
            if load + size <= capacity
        ]
        if not candidates:
            open_bins.append(
                [
                    min(
                        (c for c in costs if c >= size),
                        key=lambda c: (costs[c] / c, -c),
                    ),
                    0,
                ]
            )
        assignments.append(min(candidates)[1] if candidates else len(open_bins) - 1)
        open_bins[assignments[-1]][1] += size
    return assignments, [
        min((c for c in costs if c >= load), key=costs.get) for _, load in open_bins
    ]


def test_best_fit_opens_lowest_unit_cost_bin_picks_tightest_fit_and_downsizes():
    # Item 12 needs capacity 20, and 9 opens a bin with the lowest unit cost. 7 shares a bin with 12. 3 fits neither, so it opens a bin that is downsized to 4.
    assert pack_best_fit([12, 9, 7, 3, 1, 1], COSTS) == (
        [0, 1, 0, 2, 0, 1],
        [0, 0, 12, 0, 19, 9],
        [20, 10, 4],
    )


@pytest.mark.parametrize("seed", range(20))
def test_best_fit_matches_brute_force(seed):
    rng = random.Random(seed)
    costs = {capacity: rng.uniform(0.5, 1.5) * capacity for capacity in (8, 16, 32, 64)}
    sizes = sorted((rng.randint(1, 64) for _ in range(80)), reverse=True)
    assignments, _, capacities = pack_best_fit(sizes, costs)
    assert (assignments, capacities) == reference_best_fit(sizes, costs)


def test_packs_each_token_once_regardless_of_input_partitioning(spark):
    rng = random.Random(3)
    costs = compute_sequence_costs([64, 128, 256], overhead=8, attention_span=2048)
    lengths = {
        doc_id: 50 if doc_id % 3 == 0 else int(rng.expovariate(1 / 90)) + 1
        for doc_id in range(900)
    }
    lengths_df = make_lengths_df(spark, (lengths | {900: 100_000}).items())
    packed_rows = pack_sequences(lengths_df, costs, shard_pieces=300).collect()
    assert sorted(packed_rows) == sorted(
        pack_sequences(lengths_df.repartition(7), costs, shard_pieces=300).collect()
    )

    for doc_id, chunks in groupby(sorted(packed_rows), key=lambda row: row.doc_id):
        starts, sizes = zip(
            *((chunk.token_start, chunk.tokens) for chunk in chunks), strict=True
        )
        assert [*starts, lengths.get(doc_id, 100_000)] == [
            0,
            *accumulate(sizes),
        ] and set(sizes[:-1]) <= {256}
    total_capacity = 0
    by_sequence = sorted(packed_rows, key=lambda row: (row.sequence_id, row.position))
    for (_, capacity), chunks in groupby(
        by_sequence, key=lambda row: (row.sequence_id, row.capacity)
    ):
        positions, sizes = zip(
            *((chunk.position, chunk.tokens) for chunk in chunks), strict=True
        )
        assert list(positions) == [0, *accumulate(sizes)][:-1]
        assert capacity == min(size for size in costs if size >= sum(sizes))
        total_capacity += capacity
    assert len({row.sequence_id >> 32 for row in packed_rows}) > 3
    assert sum(row.tokens for row in packed_rows) > 0.97 * total_capacity


def test_handles_edge_case_rows(spark):
    lengths_df = make_lengths_df(
        spark, [(1, None), (2, 0), (4, 5), (3, 5), (3, 5), (None, 2)]
    )
    assert collect_sorted_rows(pack_sequences(lengths_df, COSTS)) == [
        (3, 0, 5, 0, 10, 0),
        (4, 0, 5, 0, 10, 5),
        (None, 0, 2, 1, 4, 0),
    ]
    assert pack_sequences(make_lengths_df(spark, []), COSTS).isEmpty()
    with pytest.raises(ValueError, match="capacity"):
        pack_sequences(lengths_df, {})


def test_documents_with_same_id_and_length_are_deduplicated_by_text(spark, tmp_path):
    docs_df = documents(
        spark,
        [
            (doc_id, text)
            for doc_id in (1, None)
            for text in ("a cat", "a dog", "a dog", "a man")
        ],
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    for packed_df in (
        sequence_packing(spark, str(tmp_path)),
        corpus_pipeline.pack(spark, docs_df, str(tmp_path)),
    ):
        assert (
            collect_sorted_rows(packed_df.select("doc_id", "tokens"))
            == [(1, 2)] * 3 + [(None, 2)] * 3
        )
        assert collect_sorted_rows(packed_df.select("position")) == [
            (position,) for position in range(0, 12, 2)
        ]


@pytest.mark.parametrize("keyed", [True, False])
def test_documents_with_same_id_and_length_are_spread_across_shards(spark, keyed):
    lengths_df = table(
        spark,
        "doc_id long, tokens long, row_key long",
        [(None, 5, n) for n in range(1000)],
    )
    packed_rows = pack_sequences(
        lengths_df if keyed else lengths_df.drop("row_key"), COSTS, shard_pieces=100
    ).collect()
    shard_sizes = Counter(row.sequence_id >> 32 for row in packed_rows)
    assert shard_sizes.total() == 1000 and max(shard_sizes.values()) < 150


def test_query_uses_multiple_capacities_with_high_utilization(spark, sample_dir):
    packed_rows = sequence_packing(spark, sample_dir).collect()
    capacities = {row.sequence_id: row.capacity for row in packed_rows}
    assert (
        len({row.doc_id for row in packed_rows})
        == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )
    assert len(set(capacities.values())) > 2 and sum(
        row.tokens for row in packed_rows
    ) > 0.99 * sum(capacities.values())
