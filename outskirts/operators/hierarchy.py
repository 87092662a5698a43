"""Hierarchical density-based clustering of 2D points across all radii (Campello, Moulavi and Sander, 2013).

A point's ``range`` is its squared core distance: the squared distance to its M-th nearest other point. An edge's cost
is the squared mutual reachability distance: the maximum of its squared length and the ranges of its endpoints. The
hierarchy is the minimum spanning tree over all edges, but only a few edges per point are candidates. Either one
endpoint is within the other's range, or the edge is among the shortest in its direction (after Yao, 1982): if M - 1
points in the same 45-degree cone were nearer, any of them would provide a cheaper path.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, expr, lag, lit

from outskirts.operators.frames import top_n_per_group
from outskirts.operators.nearest import compute_ranked_distances
from outskirts.operators.skew import lookup_join
from outskirts.operators.spanning import (
    EDGE_COLUMNS,
    minimum_spanning_forest,
    without_cycles,
)
from outskirts.operators.tile_joins import compute_local_knn_bounds, find_knn_in_cones
from outskirts.operators.tiles import xy_to_coords, build_tile_index
from outskirts.sources.scratch import materialize
from outskirts.validation import require_integer

# Number of tiles whose edges are processed together as one patch. Consecutively numbered tiles are spatially close.
PATCH_TILES = 256


def build_density_tree(points: DataFrame, key: str, min_neighbors: int) -> DataFrame:
    """Return the tree's edges between the points' unique keys: the lower ``id``, the ``other_id`` and the ``cost``.

    Ties go to the lower ids. The edges that cost less than a squared radius connect the clusters of inliers at that
    radius. With ``min_neighbors`` points or fewer, core distances are undefined and no edges are returned.
    """
    require_integer("min_neighbors", min_neighbors, at_least=1)
    k = min_neighbors + 1
    points = points.select(col(key).alias("id"), "x", "y")
    # k points at one position are enough for a core distance of 0. Any further duplicates attach to the first point.
    first_id = lag("id", k - 1).over(Window.partitionBy("x", "y").orderBy("id"))
    capped_points = materialize(
        top_n_per_group(points, k, ["id"], ["x", "y"]).withColumn("first", first_id)
    )
    dense_positions = materialize(
        capped_points.filter(col("place") == k).selectExpr(
            "x", "y", "first", "id AS last"
        )
    )
    excess_duplicates = lookup_join(points, dense_positions, ["x", "y"]).filter(
        col("id") > col("last")
    )

    index = build_tile_index(xy_to_coords(capped_points, "id"), 2, k)
    core_distances = compute_ranked_distances(
        index, compute_local_knn_bounds(index, k), {"range": min_neighbors}
    )
    with_core_distances = capped_points.join(core_distances, "id").filter(
        lit(index.n_points >= k)
    )
    vertices = materialize(
        with_core_distances.select("id", array("x", "y", "range").alias("coords"))
    )
    neighbors_per_cone = max(1, min_neighbors - 1)
    prune_edges = partial(without_cycles, cost="value")
    edges = find_knn_in_cones(
        build_tile_index(vertices, 2, k, carried=1), neighbors_per_cone, prune_edges
    )
    edges = edges.withColumn("patch", expr(f"tile div {PATCH_TILES}"))
    return minimum_spanning_forest(edges).union(
        excess_duplicates.selectExpr("0D", "first", "id").toDF(*EDGE_COLUMNS)
    )
