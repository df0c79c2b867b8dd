"""Exact nearest-neighbour search on a sphere that avoids all-pairs comparison in dense areas.

Targets are indexed in a hierarchical grid of cubes, which is searched from coarse to fine:

1. Join each query point (`seeker`) to the count and bounding box of every non-empty cube nearby.
2. Derive `limit`, an upper bound on the distance to its k-th nearest target, and prune cubes
   that lie entirely beyond it.
3. Join the remaining sparse cubes to their targets to produce candidate pairs. Subdivide dense
   cubes and repeat from step 1 with their children.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions import geo
from kickstand.operators.lookup import LookupTable
from kickstand.sources.frames import union_all
from kickstand.sources.scratch import materialize

# Cubes with more targets than this are subdivided instead of joined to their targets.
DENSE_CELL_THRESHOLD = 64

# Grid levels, as the number of bits shifted off the finest coordinates. A block is wider than the
# search radius, any two points in a cell are within the radius of each other, and the finest
# level roughly matches the precision of 32-bit latitudes and longitudes.
_BLOCK_LEVEL = 11
_CELL_LEVEL = 10
_FINEST_LEVEL = 0
_GRID_LEVELS = range(_CELL_LEVEL, _FINEST_LEVEL - 1, -2)

# Distances are ranked in whole metres, so a point a metre farther may still tie.
_TIE_TOLERANCE_M = 1.001
_ROUNDING_TOLERANCE_M = 1e-6


@dataclass(frozen=True)
class Grid:
    """Hierarchical 3D grid for a search radius of up to `reach_m` metres."""

    reach_m: float

    @property
    def cell_edge_m(self) -> float:
        return 0.999 * geo.chord_length_m(self.reach_m) / math.sqrt(3)

    def cube(self, point_col: str, level: int) -> Column:
        """Return the x, y, z index of the cube containing the point at the given grid level."""
        finest_edge_m = self.cell_edge_m / 2**_CELL_LEVEL
        offsets = {axis: F.col(point_col)[axis] + geo.EARTH_RADIUS_M for axis in "xyz"}
        return F.struct(
            *(
                F.shiftright(F.floor(offset_m / finest_edge_m), level).alias(axis)
                for axis, offset_m in offsets.items()
            )
        )

    def cell(self, point_col: str) -> Column:
        """Return the point's cell index. Points in a cell are within `reach_m` of each other."""
        return self.cube(point_col, _CELL_LEVEL)


def find_nearest_neighbours(
    query_df: DataFrame, target_df: DataFrame, k: int, radius_m: int
) -> DataFrame:
    """Find the `k` nearest (target, to_point) rows within `radius_m` of each (seeker, from_point).

    Excludes self-matches. Adds `distance_m` in whole metres and the 1-based rank `place`, with
    ties broken by ascending target id. Additional target columns are preserved.
    """
    # Fetch one extra to allow for a self-match. Of co-located targets, only the lowest ids qualify.
    search_k = k + 1
    eligible_df = materialize(
        _limit_targets_per_group(target_df, "to_point", search_k), "targets"
    )
    pairs_df = find_candidate_pairs(
        Grid(radius_m + _TIE_TOLERANCE_M), query_df, eligible_df, search_k
    )
    rank_window = Window.partitionBy("seeker").orderBy("distance_m", "target")
    return (
        pairs_df.withColumn("distance_m", F.round("distance_m").cast("int"))
        .filter(
            (F.col("seeker") != F.col("target")) & (F.col("distance_m") <= radius_m)
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= k)
    )


def find_linked_cells(grid: Grid, points_df: DataFrame, id_col: str) -> DataFrame:
    """Return the cell pairs (one, other) linked by two `point` values within the search radius.

    `id_col` uniquely identifies each point.
    """
    locations_df = materialize(
        points_df.groupBy("point").agg(F.min(id_col).alias(id_col)), "spots"
    )
    query_df = locations_df.toDF("from_point", "seeker")
    target_df = locations_df.toDF("to_point", "target")
    pairs_df = find_candidate_pairs(grid, query_df, target_df, 1, per_later_cell=True)
    within_radius_df = pairs_df.filter(F.col("distance_m") <= grid.reach_m)
    edge_cols = [grid.cell("from_point").alias("one"), F.col("cell").alias("other")]
    return within_radius_df.select(edge_cols).distinct()


def find_candidate_pairs(
    grid: Grid,
    query_df: DataFrame,
    target_df: DataFrame,
    k: int,
    per_later_cell: bool = False,
) -> DataFrame:
    """Return candidate pairs that include each query point's `k` nearest targets within the radius.

    `target_df` must be materialized. With `per_later_cell`, the guarantee applies separately to
    each `cell` that sorts after the query point's own cell.
    """
    search_key = ["seeker", "cell"] if per_later_cell else ["seeker"]
    frontier_cols = [*query_df.columns, "cell", "limit"]
    max_chord_m = F.lit(geo.chord_length_m(grid.reach_m) + _ROUNDING_TOLERANCE_M)
    frontier_df = query_df.withColumns(
        {"parent": grid.cube("from_point", _BLOCK_LEVEL), "limit": max_chord_m}
    )
    is_dense = F.col("points") > DENSE_CELL_THRESHOLD
    pair_dfs = []
    for level in _GRID_LEVELS:
        indexed_df = target_df.withColumn("cube", grid.cube("to_point", level))
        cubes_df = materialize(_summarize_cubes(grid, indexed_df, level), "cubes")
        lookup_df = (
            _replicate_to_neighbour_blocks(cubes_df)
            if level == _CELL_LEVEL
            else cubes_df
        )
        joined_df = LookupTable(lookup_df, "parent", stored=True).join(frontier_df)
        if per_later_cell:
            joined_df = joined_df.filter(grid.cell("from_point") < F.col("cell"))
        pruned_df = _prune_by_distance_bound(joined_df, k, search_key).select(
            *frontier_cols, "cube", "points"
        )
        if level == _FINEST_LEVEL or cubes_df.filter(is_dense).isEmpty():
            pair_dfs.append(
                LookupTable(indexed_df, "cube", stored=True).join(pruned_df)
            )
            break
        pruned_df = materialize(pruned_df, "frontier")
        # The cap drops no targets from sparse cubes; dense cubes are handled at a finer level.
        sparse_lookup = LookupTable(
            _limit_targets_per_group(indexed_df, "cube", DENSE_CELL_THRESHOLD), "cube"
        )
        pair_dfs.append(sparse_lookup.join(pruned_df.filter(~is_dense)))
        frontier_df = pruned_df.filter(is_dense).select(
            *frontier_cols, F.col("cube").alias("parent")
        )
    distance = geo.great_circle_m(F.col("from_point"), F.col("to_point"))
    return union_all(pair_dfs).withColumn("distance_m", distance)


def _limit_targets_per_group(
    target_df: DataFrame, group_col: str, limit: int
) -> DataFrame:
    """Keep the `limit` lowest target ids per group. Spark also applies the limit before shuffling."""
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy("target"))
    return (
        target_df.withColumn("_rank", rank)
        .filter(F.col("_rank") <= limit)
        .drop("_rank")
    )


def _summarize_cubes(grid: Grid, indexed_df: DataFrame, level: int) -> DataFrame:
    """Return the parent, point count and bounding box of each non-empty cube at this level."""
    parent_level = _BLOCK_LEVEL if level == _CELL_LEVEL else level - _GRID_LEVELS.step
    return indexed_df.groupBy(
        grid.cube("to_point", parent_level).alias("parent"), "cube"
    ).agg(
        F.count("*").alias("points"),
        F.struct(*(F.min(f"to_point.{axis}").alias(axis) for axis in "xyz")).alias(
            "low"
        ),
        F.struct(*(F.max(f"to_point.{axis}").alias(axis) for axis in "xyz")).alias(
            "high"
        ),
    )


def _replicate_to_neighbour_blocks(cells_df: DataFrame) -> DataFrame:
    """Replicate each `cell` to its own block and the 26 adjacent blocks that may be in range."""
    offsets_sql = ", ".join(
        f"array{offset}" for offset in product((-1, 0, 1), repeat=3)
    )
    block, offset = F.col("parent"), F.col("_step")
    neighbour_block = F.struct(
        *((block[axis] + offset[i]).alias(axis) for i, axis in enumerate("xyz"))
    )
    exploded_df = cells_df.withColumn(
        "_step", F.explode(F.expr(f"array({offsets_sql})"))
    )
    return exploded_df.withColumns(
        {"parent": neighbour_block, "cell": F.col("cube")}
    ).drop("_step")


def _prune_by_distance_bound(
    df: DataFrame, k: int, search_key: Sequence[str]
) -> DataFrame:
    """Tighten each search's distance bound from its candidate cubes and prune those beyond it."""
    lower_gaps = [F.col(f"low.{axis}") - F.col(f"from_point.{axis}") for axis in "xyz"]
    upper_gaps = [F.col(f"from_point.{axis}") - F.col(f"high.{axis}") for axis in "xyz"]
    axis_gaps = list(zip(lower_gaps, upper_gaps))
    df = df.withColumns(
        {
            "_near": geo.length([F.greatest(*gaps, F.lit(0.0)) for gaps in axis_gaps]),
            "_far": geo.length([F.least(*gaps) for gaps in axis_gaps]),
        }
    )
    is_within_bound = F.col("_near") <= F.col("limit")
    distance_window = Window.partitionBy(*search_key).orderBy("_far")
    full_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    df = df.filter(is_within_bound).withColumn(
        "_enough", F.sum("points").over(distance_window) >= k
    )
    upper_bound = F.min(F.when(F.col("_enough"), F.col("_far"))).over(full_window)
    return df.withColumn(
        "limit", F.least("limit", upper_bound + _TIE_TOLERANCE_M)
    ).filter(is_within_bound)
