"""Connected components over a graph of grid cells.

Edges connect adjacent cells, so components can be computed per tile. Each iteration merges the
connected nodes within a tile and passes only the distinct cross-tile edges to the next iteration,
whose tiles are eight times as wide. The iteration count is bounded by the global grid size rather
than the graph diameter, and the work per tile by its area rather than its point count.
"""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.operators.lookup import LookupTable
from kickstand.sources.scratch import materialize

AXIS_BITS = 21

# Log2 of the tile width in cells for each iteration; the last covers the whole grid.
_TILE_BITS = range(6, AXIS_BITS + 1, 3)
_LABEL_SCHEMA = "node bigint, root bigint"


def node_id(cell: Column) -> Column:
    """Pack a cell's x, y and z indices, each below 2 ** `AXIS_BITS`, into one integer."""
    return sum(F.shiftleft(cell[axis], AXIS_BITS * n) for n, axis in enumerate("xyz"))


def assign_component_ids(
    df: DataFrame, node_col: str, edges_df: DataFrame
) -> DataFrame:
    """Replace each node ID with the minimum ID in its component, given edges (`one`, `other`)."""
    for tile_bits in _TILE_BITS:
        tiled_df = materialize(edges_df, "links").withColumn(
            "tile", _tile_id("one", tile_bits)
        )
        is_same_tile = F.col("tile") == _tile_id("other", tile_bits)
        roots_df = (
            tiled_df.where(is_same_tile)
            .groupBy("tile")
            .applyInPandas(_make_tile_union_find(), _LABEL_SCHEMA)
        )
        root_lookup = LookupTable(roots_df, "node")
        df = _relabel(df, node_col, root_lookup)
        cross_tile_df = tiled_df.where(~is_same_tile).select("one", "other")
        if cross_tile_df.isEmpty():
            break
        edges_df = _relabel(
            _relabel(cross_tile_df, "one", root_lookup), "other", root_lookup
        ).distinct()
    return df


def _relabel(df: DataFrame, node_col: str, root_lookup: LookupTable) -> DataFrame:
    """Replace each node ID with its root. Root nodes have no lookup row and keep their ID."""
    joined_df = root_lookup.join(df.withColumnRenamed(node_col, "node"), "left")
    return joined_df.withColumn(node_col, F.coalesce("root", "node")).select(
        *df.columns
    )


def _tile_id(node_col: str, tile_bits: int) -> Column:
    axis_mask = 2**AXIS_BITS - 2**tile_bits
    return F.col(node_col).bitwiseAND(
        sum(axis_mask << (AXIS_BITS * n) for n in range(3))
    )


def _make_tile_union_find() -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return a per-tile union-find as a closure, so executors need not import this package."""

    def union_find(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        parents = {}

        def find(node: int) -> int:
            while (parent := parents.get(node, node)) != node:
                parents[node] = parents.get(parent, parent)
                node = parent
            return node

        for src, dst in zip(edges_pdf["one"].tolist(), edges_pdf["other"].tolist()):
            min_root, max_root = sorted((find(src), find(dst)))
            if min_root != max_root:
                parents[max_root] = min_root
        nodes = list(parents)
        return pd.DataFrame(
            {"node": nodes, "root": [find(node) for node in nodes]}, dtype="int64"
        )

    return union_find
