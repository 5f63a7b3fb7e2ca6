"""Grid-based clustering of nearby 2D points without enumerating point pairs.

The plane is divided into square cells with side length equal to the radius. All points in a cell are
connected, and any other direct connection must be to one of the eight adjacent cells. Clustering therefore
reduces to testing which adjacent cells are connected and finding the components of that cell graph.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.components import connected_components
from tripmart.operators.joins import join_lookup
from tripmart.sources.scratch import stage

# Offsets to half of a cell's neighbours; the other half are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((1, 0), (0, 1), (1, 1), (1, -1))
_CELLS_PER_STRIP = 16


def cluster_nearby(
    points: DataFrame, group_cols: Sequence[str], radius: int
) -> DataFrame:
    """Assign a ``cluster`` id to each distinct point, omitting those a prefilter identifies as isolated.

    Two points are connected if they match on ``group_cols`` and their integer coordinates ``x`` and ``y``
    each differ by at most ``radius``. A cluster is a connected component of these points.
    """
    gridded = points.withColumns(
        {
            f"_cell_{axis}": F.expr(f"({axis} - pmod({axis}, {radius})) div {radius}")
            for axis in "xy"
        }
    )
    candidates = stage(
        _drop_isolated_points(gridded, group_cols).withColumn(
            "_id", F.monotonically_increasing_id()
        )
    )
    components = connected_components(_build_cell_edges(candidates, group_cols, radius))

    cell_keys = [*group_cols, "_cell_x", "_cell_y"]
    clusters = (
        candidates.groupBy(*cell_keys)
        .agg(F.min("_id").alias("node"))
        .join(components, "node", "left")
        .select(*cell_keys, F.coalesce("component", "node").alias("cluster"))
    )
    return join_lookup(candidates, clusters, cell_keys, how="inner").select(
        *points.columns, "cluster"
    )


def _drop_isolated_points(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Drop points that share no strip of cells with another point. The check shuffles one hash per point."""
    strips = F.sequence(
        *(F.expr(f"(_cell_x + {offset}) div {_CELLS_PER_STRIP}") for offset in (0, 1))
    )
    bucketed = points.withColumn("_strip", F.explode(strips)).withColumn(
        "_strip", F.xxhash64(*group_cols, "_strip")
    )
    shared_strips = stage(
        bucketed.groupBy("_strip").count().filter(F.col("count") > 1).select("_strip")
    )
    return (
        join_lookup(bucketed, shared_strips, ["_strip"], how="left_semi")
        .drop("_strip")
        .distinct()
    )


def _build_cell_edges(
    points: DataFrame, group_cols: Sequence[str], radius: int
) -> DataFrame:
    """Build edges between adjacent cells with connected points, identifying each cell by its minimum point id.

    ``u`` and ``v`` are a point's offsets within its cell, signed by the direction of the neighbour. A point
    in the far cell is within the radius of a point in the near cell if neither of its offsets is larger.
    A sweep over the distinct values of ``u`` checks whether such a pair exists.
    """
    neighbour_structs = ", ".join(
        f"named_struct('dx', {dx}, 'dy', {dy}, 'far', {far})"
        for dx, dy in _NEIGHBOUR_OFFSETS
        for far in (0, 1)
    )
    dx = F.col("dx")
    dy = F.col("dy")
    far = F.col("far")
    cell_pair_keys = [*group_cols, "near_x", "near_y", "dx", "dy"]
    running_min_far_v = F.min("far_v").over(
        Window.partitionBy(*cell_pair_keys).orderBy("u")
    )
    return (
        points.selectExpr("*", f"inline(array({neighbour_structs}))")
        .withColumns(
            {
                "near_x": F.col("_cell_x") - far * dx,
                "near_y": F.col("_cell_y") - far * dy,
                "u": dx * F.pmod("x", radius),
                "v": dy * F.pmod("y", radius),
            }
        )
        .groupBy(*cell_pair_keys, "u")
        .agg(
            F.max(F.when(far == 0, F.col("v"))).alias("near_v"),
            F.min(F.when(far == 1, F.col("v"))).alias("far_v"),
            F.min(F.when(far == 0, F.col("_id"))).alias("src"),
            F.min(F.when(far == 1, F.col("_id"))).alias("dst"),
        )
        .withColumn("in_reach", running_min_far_v <= F.col("near_v"))
        .groupBy(*cell_pair_keys)
        .agg(
            F.min("src").alias("src"),
            F.min("dst").alias("dst"),
            F.bool_or("in_reach").alias("linked"),
        )
        .filter("linked")
        .select("src", "dst")
    )
