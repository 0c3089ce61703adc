"""Best-fit packing of documents into training sequences of several permitted lengths.

The method is the adapted best-fit decreasing of Crainic et al., "Efficient lower bounds and heuristics for the
variable cost and size bin packing problem" (2011).
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, pmod, sequence, xxhash64

from scoreloom.llm.batches import num_partitions_for
from scoreloom.sources.files import checkpoint_to_shared_storage

_PLACEMENT_SCHEMA = "doc_id long, token_start long, tokens long, sequence_id long, capacity long, position long"


def compute_sequence_costs(
    capacities: Iterable[int], overhead: float = 64, attention_span: float = 65_536
) -> dict[int, float]:
    """Return the training cost, in tokens, of one sequence of each capacity.

    The cost is a fixed `overhead`, plus the length, plus a quadratic attention term that equals the length at
    `attention_span` tokens.
    """
    return {
        capacity: overhead + capacity + capacity**2 / attention_span
        for capacity in capacities
    }


def pack_sequences(
    lengths: DataFrame, costs: Mapping[int, float], shard_pieces: int = 20_000
) -> DataFrame:
    """Pack documents of known length (`doc_id`, `tokens`) into sequences, given the `costs` of allowed capacities.

    Only documents longer than the maximum capacity are split, into chunks of that length plus a remainder. The
    output has one row per chunk: `tokens` tokens starting at `token_start` are placed at `position` in sequence
    `sequence_id`, whose length is `capacity`. Chunks are hash-partitioned into shards of about `shard_pieces` and
    packed in parallel, so the result does not depend on the input partitioning. Ties in length are broken by id.

    Rows are deduplicated on id, length and `row_key`, which `compute_token_lengths` can add. Without that column,
    every row is packed. Null is treated as a regular id, and chunks with the same id, start and length are
    interchangeable. Documents with null or zero length are skipped. Empty input produces no sequences.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "packing needs at least one capacity, and all must be positive"
        )
    max_capacity = max(costs)
    token_start = explode(
        sequence(lit(0).cast("long"), col("tokens") - 1, lit(max_capacity).cast("long"))
    )
    chunks = checkpoint_to_shared_storage(
        _with_row_keys(lengths)
        .filter(col("tokens") > 0)
        .withColumn("token_start", token_start)
        .withColumn(
            "tokens", least(col("tokens") - col("token_start"), lit(max_capacity))
        )
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        sorted_chunks = shard.sort_by(
            [
                ("tokens", "descending"),
                ("doc_id", "ascending"),
                ("token_start", "ascending"),
            ]
        )
        bin_ids, positions, capacities = pack_best_fit(
            sorted_chunks["tokens"].to_pylist(), costs
        )
        return pa.table(
            {
                **{
                    name: sorted_chunks[name]
                    for name in ("doc_id", "token_start", "tokens")
                },
                "sequence_id": (shard["shard"][0].as_py() << 32) + np.array(bin_ids),
                "capacity": np.array(capacities)[bin_ids],
                "position": positions,
            }
        )

    num_shards = num_partitions_for(chunks.count(), shard_pieces)
    shard_id = pmod(
        xxhash64("doc_id", "row_key", "token_start", "tokens"), lit(num_shards)
    )
    return (
        chunks.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(pack_shard, _PLACEMENT_SCHEMA)
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Return each item's bin, its position within that bin, and each bin's final capacity.

    Each item goes into the open bin with the tightest fit. If none fits, a new bin is opened with the sufficient
    capacity that has the lowest unit cost. Finally, each bin is resized to the cheapest capacity that fits its load.
    """
    by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, -capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    open_bins: list[tuple[int, int]] = []
    loads, bin_ids, positions = [], [], []
    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = _first_fitting_capacity(by_unit_cost, size)
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        positions.append(loads[bin_id])
        loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return (
        bin_ids,
        positions,
        [_first_fitting_capacity(by_cost, load) for load in loads],
    )


def _with_row_keys(lengths: DataFrame) -> DataFrame:
    """Return one row per document, with a `row_key` that distinguishes documents with the same id and length."""
    columns = [col(name).cast("long").alias(name) for name in ("doc_id", "tokens")]
    if "row_key" in lengths.columns:
        return lengths.select(*columns, "row_key").distinct()
    row_number = explode(sequence(lit(1).cast("long"), "count"))
    return (
        lengths.groupBy(*columns)
        .count()
        .select("doc_id", "tokens", row_number.alias("row_key"))
    )


def _first_fitting_capacity(capacities: Sequence[int], load: int) -> int:
    return next(capacity for capacity in capacities if capacity >= load)
