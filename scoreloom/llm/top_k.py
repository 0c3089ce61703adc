"""Exact top-k inner product search using the threshold algorithm of Fagin, Lotem and Naor (2001)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from scoreloom.llm.batches import num_partitions_for
from scoreloom.sources.files import checkpoint_to_shared_storage

_INITIAL_DEPTH = 8


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component x to the integer floor(scale * x). Null and non-finite values become null."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < float("inf"), floor(scaled))

    return transform(vector, quantise_component)


def find_top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = False,
    shard_rows: int = 8192,
    block_rows: int = 1024,
) -> DataFrame:
    """Return up to `k` top-scoring vectors per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    `queries` needs `query_id`, `vectors` needs `vec_id`, and both need an integer array column `vector`. Ties are
    broken by the smaller ID. `skip_own_id` excludes matches where `vec_id` equals `query_id`. Each tile, a shard of
    about `shard_rows` vectors paired with a block of about `block_rows` queries, is searched in a single task and
    emits up to `k` rows per query.

    Rows with a null ID, vector or component are dropped. Rows are deduplicated by ID, keeping the maximum vector.
    Shorter vectors are zero-padded. Raises an error if components are large enough that a score could overflow.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _prepare_vectors(queries, "query_id")
    vectors = _prepare_vectors(vectors, "vec_id")
    num_blocks = num_partitions_for(queries.count(), block_rows)
    num_shards = num_partitions_for(vectors.count(), shard_rows)

    def assign_tiles(
        df: DataFrame,
        key: str,
        hash_axis: tuple[str, int],
        replication_axis: tuple[str, int],
    ) -> DataFrame:
        bucketed = df.withColumn(
            hash_axis[0], pmod(xxhash64(key), lit(hash_axis[1])).cast("int")
        )
        return bucketed.withColumn(
            replication_axis[0], explode(sequence(lit(0), lit(replication_axis[1] - 1)))
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k, skip_own_id)

    query_tiles = assign_tiles(
        queries, "query_id", ("block", num_blocks), ("shard", num_shards)
    ).groupBy("block", "shard")
    vector_tiles = assign_tiles(
        vectors, "vec_id", ("shard", num_shards), ("block", num_blocks)
    ).groupBy("block", "shard")
    candidates = query_tiles.cogroup(vector_tiles).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class SortedLists:
    """Index of a matrix with one list of row indices per dimension, sorted by the value in that dimension."""

    def __init__(self, matrix: np.ndarray) -> None:
        ascending = np.argsort(matrix.T, axis=1, kind="stable")
        self._matrix = matrix
        self._lists = np.stack([ascending, ascending[:, ::-1]])

    def search(
        self, query: np.ndarray, k: int, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top `k` row indices not masked by `excluded`, their scores and the scan depth.

        Each list is scanned in descending order if the query component is positive, otherwise ascending, and each
        new row is fully scored. The components at the current depth give an upper bound on the score of any unseen
        row. An unseen row could still win a tie on row index, so the search stops only when that bound is strictly
        below the kth score.
        """
        dimensions = np.arange(len(query))
        directions = (query > 0).astype(int)
        unseen = ~excluded
        rows = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        depth = 0
        while unseen.any():
            in_batch = np.zeros_like(unseen)
            batch = self._lists[
                directions, dimensions, depth : 2 * depth + _INITIAL_DEPTH
            ]
            in_batch[batch] = True
            depth += batch.shape[1]
            new_rows = np.flatnonzero(in_batch & unseen)
            unseen[new_rows] = False
            rows, scores = _select_top_k(
                np.append(rows, new_rows),
                np.append(scores, self._matrix[new_rows] @ query),
                k,
            )
            if (
                len(rows) == k
                and self._matrix[batch[:, -1], dimensions] @ query < scores[-1]
            ):
                break
        return rows, scores, depth


def _select_top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(rows) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        rows = rows[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]


def _prepare_vectors(df: DataFrame, key: str) -> DataFrame:
    typed = df.select(col(key).cast("long"), col("vector").cast("array<long>"))
    valid = typed.filter(isnotnull(key) & forall("vector", isnotnull))
    return checkpoint_to_shared_storage(
        valid.groupBy(key).agg(F.max("vector").alias("vector"))
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    results = {"query_id": [], "vec_id": [], "score": []}
    if len(block) and len(shard):
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        width = max(
            1,
            *(
                pc.max(pc.list_value_length(table["vector"])).as_py()
                for table in (block, shard)
            )
        )
        queries = _matrix(block["vector"], width)
        matrix = _matrix(shard["vector"], width)
        if (
            np.abs(queries, dtype=float).max(axis=0)
            @ np.abs(matrix, dtype=float).max(axis=0)
            >= 2.0**62
        ):
            raise ValueError(
                "these vectors are too large for exact 64-bit scores: use a smaller scale"
            )
        index = SortedLists(matrix)
        for query_id, query in zip(block["query_id"].to_pylist(), queries, strict=True):
            rows, scores, _ = index.search(query, k, (ids == query_id) & skip_own_id)
            results["query_id"] += [query_id] * len(rows)
            results["vec_id"] += ids[rows].tolist()
            results["score"] += scores.tolist()
    return pa.table(
        {name: pa.array(values, pa.int64()) for name, values in results.items()}
    )


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
