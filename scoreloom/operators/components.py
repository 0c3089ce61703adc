"""Connected components by alternating large-star and small-star passes.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and long chains converge in a roughly logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from scoreloom.operators.joins import lookup
from scoreloom.sources.files import checkpoint_to_shared_storage


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no row of their own.

    `edges` has the columns `node` and `neighbour`; direction, self-loops and duplicates are ignored. Each
    iteration ends in a reliable checkpoint, which truncates the lineage and survives executor loss.
    """
    descending_edges = edges.filter(col("node") != col("neighbour")).select(
        greatest("node", "neighbour").alias("node"),
        least("node", "neighbour").alias("neighbour"),
    )
    current_edges = checkpoint_to_shared_storage(descending_edges.distinct())
    while not _is_star_forest(current_edges):
        current_edges = checkpoint_to_shared_storage(
            _small_star(_large_star(current_edges))
        )
    return current_edges.withColumnRenamed("neighbour", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    return edges.select(inline(array(struct("node", "neighbour"), reversed_edge)))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("least"))


def _large_star(descending_edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    min_neighbours = _get_min_neighbours(descending_edges).withColumnRenamed(
        "node", "neighbour"
    )
    joined_df = lookup(descending_edges, min_neighbours, ["neighbour"], "left")
    return joined_df.select(
        "node", coalesce("least", "neighbour").alias("neighbour")
    ).distinct()


def _small_star(descending_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("neighbour") == col("least"), col("node")).otherwise(
        col("neighbour")
    )
    joined_df = lookup(
        descending_edges, _get_min_neighbours(descending_edges), ["node"]
    )
    return joined_df.select(
        source_node.alias("node"), col("least").alias("neighbour")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    stats_df = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), count("*").alias("n"))
    )
    return stats_df.filter((col("least") < col("node")) & (col("n") > 1)).isEmpty()
