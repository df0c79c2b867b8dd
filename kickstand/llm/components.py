"""Distributed connected components for graphs that need not fit on a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.operators.lookup import LookupTable
from kickstand.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (`one`, `other`), map each non-root `node` to `root`, its component's lowest node.

    Edges point from the higher node to the lower. Each iteration redirects a node's edge to its
    lowest neighbour to that neighbour's own lowest neighbour (pointer jumping), and moves its other
    edges to the lowest neighbours of both endpoints. Paths halve each time, so the iteration count
    is logarithmic in path length. Each iteration is materialized, and the joins handle skew from
    high-degree nodes.
    """
    edges = _materialize_edges(input_edges, F.col("one"), F.col("other"), F.lit(True))
    while not edges.filter("moved").isEmpty():
        node_lookup = LookupTable(
            edges.groupBy("node").agg(F.min("root").alias("lowest")), "node"
        )
        root_lookup = LookupTable(
            node_lookup.rows.toDF("root", "beyond"), "root", stored=True
        )
        joined = root_lookup.join(node_lookup.join(edges, stored=True), "left")
        is_lowest = F.col("root") == F.col("lowest")
        edges = _materialize_edges(
            joined,
            F.when(is_lowest, F.col("node")).otherwise(F.col("lowest")),
            F.ifnull("beyond", "root"),
            ~is_lowest | F.col("beyond").isNotNull(),
        )
    return edges.drop("moved")


def _materialize_edges(
    df: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    endpoints = [F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")]
    edges = df.filter(src != dst).select(*endpoints, changed.alias("moved"))
    return materialize(
        edges.groupBy("node", "root").agg(F.max("moved").alias("moved")), "edges"
    )
