"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step halves
long paths using only aggregations and joins. Aggregates are materialized before they are joined,
since only then can adaptive query execution split the skewed partition of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from tapeline.workspace import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` is a two-column undirected edge list. The roots themselves get no output row.
    """
    src_col, dst_col = edges.columns
    directed_edges = materialize(
        edges.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.select("node", "root")
        .union(edges.select("root", "node"))
        .toDF("node", "other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    per_node = _symmetrize_edges(edges).groupBy("node")
    degrees = per_node.agg(F.min("other").alias("least"), count("*").alias("degree"))
    return degrees.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _symmetrize_edges(edges)
    min_nodes = neighbours.groupBy("node").agg(
        least(F.min("other"), col("node")).alias("root")
    )
    larger_neighbours = neighbours.filter(col("other") > col("node"))
    return larger_neighbours.join(materialize(min_nodes), "node").select(
        col("other").alias("node"), "root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_nodes = edges.groupBy("node").agg(F.min("root").alias("least"))
    return (
        edges.join(materialize(min_nodes), "node")
        .select(
            explode(array("node", "root")).alias("node"), col("least").alias("root")
        )
        .filter(col("node") != col("root"))
        .distinct()
    )
