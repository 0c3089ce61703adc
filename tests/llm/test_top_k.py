"""The threshold algorithm matches brute-force top-k search and terminates early when possible."""

import math

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from scoreloom.llm.definitions import NEAREST_EMBEDDINGS_SQL
from scoreloom.llm.queries import nearest_embeddings
from scoreloom.llm.top_k import SortedLists, quantise, find_top_inner_products
from tests.llm.corpus import assert_matches_duckdb, table, with_clashing_columns
from tests.support import collect_sorted_rows


def make_vectors_df(spark, rows, id_col="vec_id"):
    return with_clashing_columns(
        table(spark, f"{id_col} long, vector array<long>", rows)
    )


def reference_top_k(matrix, query, k, excluded_rows=()):
    ranked = sorted(
        (-int(vector @ query), row)
        for row, vector in enumerate(matrix)
        if row not in excluded_rows
    )
    return [(row, -score) for score, row in ranked[:k]]


@pytest.mark.parametrize("seed", range(40))
def test_search_with_many_ties_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(-3, 4, (rng.integers(1, 400), rng.integers(1, 5)))
    query = rng.integers(-2, 3, matrix.shape[1])
    exclusion_mask = np.arange(len(matrix)) == seed
    rows, scores, _ = SortedLists(matrix).search(query, 5, exclusion_mask)
    assert list(zip(rows, scores, strict=True)) == reference_top_k(
        matrix, query, 5, [seed]
    )


def test_search_terminates_early_when_upper_bound_cannot_beat_kth_score():
    rng = np.random.default_rng(0)
    matrix = rng.integers(-1000, 1000, (20_000, 1)) * [1, 1, -1] + rng.integers(
        -20, 20, (20_000, 3)
    )
    query = np.array([2, 1, -3])
    rows, scores, depth = SortedLists(matrix).search(
        query, 5, np.zeros(len(matrix), bool)
    )
    assert (
        list(zip(rows, scores, strict=True)) == reference_top_k(matrix, query, 5)
        and depth < 200
    )


def test_sharded_search_with_duplicate_vectors_matches_brute_force(spark):
    matrix = np.random.default_rng(1).integers(-5, 6, (600, 8))
    matrix[::3] = 5
    rows = list(enumerate(matrix.tolist()))
    queries_df = make_vectors_df(spark, rows[::20], "query_id")
    result_df = find_top_inner_products(
        queries_df,
        make_vectors_df(spark, rows),
        4,
        skip_own_id=True,
        shard_rows=100,
        block_rows=8,
    )
    assert collect_sorted_rows(result_df) == [
        (query_id, rank, *hit)
        for query_id in range(0, 600, 20)
        for rank, hit in enumerate(
            reference_top_k(matrix, matrix[query_id], 4, [query_id]), 1
        )
    ]


def test_handles_edge_case_rows(spark):
    vectors_df = make_vectors_df(
        spark,
        [
            (1, None),
            (2, [9, None]),
            (None, [9, 9]),
            (3, [1, 1]),
            (3, [1, 1]),
            (4, [2]),
            (5, []),
        ],
    )
    queries_df = make_vectors_df(spark, [(3, [1, 1]), (7, None), (8, [])], "query_id")
    expected = [
        (3, 1, 3, 2),
        (3, 2, 4, 2),
        (3, 3, 5, 0),
        (8, 1, 3, 0),
        (8, 2, 4, 0),
        (8, 3, 5, 0),
    ]
    assert (
        collect_sorted_rows(find_top_inner_products(queries_df, vectors_df, 5))
        == expected
    )
    assert find_top_inner_products(queries_df, make_vectors_df(spark, []), 5).isEmpty()
    assert find_top_inner_products(
        make_vectors_df(spark, [], "query_id"), vectors_df, 5
    ).isEmpty()


def test_raises_on_potential_score_overflow(spark):
    overflow_rows = [(1, [2**40])]
    with pytest.raises(PythonException, match="smaller scale"):
        find_top_inner_products(
            make_vectors_df(spark, overflow_rows, "query_id"),
            make_vectors_df(spark, overflow_rows),
            1,
        ).collect()


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    input_df = table(
        spark,
        "embedding array<float>",
        [([0.5, -0.001, 0.0039, None, math.nan, -math.inf],)],
    )
    assert input_df.select(quantise(col("embedding"), 256)).first()[0] == [
        128,
        -1,
        0,
        None,
        None,
        None,
    ]


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    assert_matches_duckdb(
        nearest_embeddings(spark, data_dir),
        data_dir,
        "embeddings",
        NEAREST_EMBEDDINGS_SQL,
    )
