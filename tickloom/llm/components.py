"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tickloom.folders import materialize
from tickloom.llm.columns import look_up


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in a two-column edge list. A component's root is its smallest node.

    Each iteration uses min aggregations and joins, so adjacency lists are never collected. The number of iterations
    is polylogarithmic in the size of the largest component. Each iteration is materialized to the shared folder.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = materialize(edges.filter("node != root").distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("node").alias("of")).agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return look_up(edges, _min_neighbours(edges), of=col("root")).select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    edges_with_min = look_up(edges, _min_neighbours(edges), of=col("node"))
    return edges_with_min.select(
        node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    nodes = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n_edges")
    )
    return nodes.filter("has_root = 1 AND n_edges > 1").count() == 0
