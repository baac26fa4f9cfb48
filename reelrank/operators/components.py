"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from reelrank.operators.joins import salted_join
from reelrank.sources.scratch import materialize, release


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the minimum id in its component.

    Root nodes are omitted from the result. The number of iterations is logarithmic in the longest
    path, the edge count never grows, and no adjacency list is collected into a single task.
    """
    id_columns = edge_list.columns
    edges = edge_list.select(
        greatest(*id_columns).alias("node"), least(*id_columns).alias("root")
    )
    edges = materialize(edges.filter(col("node") != col("root")))
    while not _is_star_forest(edges):
        intermediates = edges, materialize(_large_star(edges))
        edges = materialize(_small_star(intermediates[1]))
        release(*intermediates)
    return edges


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it is smaller."""
    joined = salted_join(
        edges, _min_neighbors(edges).toDF("root", "lowest"), ["root"], "left"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(edges, _min_neighbors(edges), ["node"])
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one root and no root is itself a child."""
    endpoints = edges.select("node", lit(True).alias("is_child")).union(
        edges.select("root", lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        bool_or("is_child").alias("is_child"), count("*").alias("n_edges")
    )
    return degrees.filter(col("is_child") & (col("n_edges") > 1)).isEmpty()
