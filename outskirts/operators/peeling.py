"""Iteratively remove outliers until none remain (k-core peeling), exposing points masked by other outliers.

A thin chain loses one point from each end per round, so there can be thousands of rounds, far too many to run
as Spark jobs. Instead, each spatial patch runs all its rounds in one task, assuming that points outside it
remain unless it has a removal notice for them. Patches then exchange the removals along their boundaries, and
those that receive updates are recomputed. A point's removal round can only decrease, and the result is exact at
convergence. Patches overlap slightly, so that short chains across a boundary trigger no updates.
"""

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, collect_list, count, when

from outskirts.functions.geometry import (
    CELL_COLUMNS,
    bucket,
    explode_buckets,
    clique_cell_columns,
)
from outskirts.operators.frames import count_rows, union_by_name
from outskirts.operators.neighbors import distance_join
from outskirts.operators.skew import salted_join
from outskirts.sources.scratch import materialize
from outskirts.validation import require_integer

PATCH_RADII = 192
OVERLAP_RADII = 10
_PATCH_COLUMNS = ["patch_x", "patch_y"]
_REMOVAL_SCHEMA = "patch_x bigint, patch_y bigint, point_id bigint, x double, y double, removed_in bigint"


def _peel_patch(points: pa.Table, notices: pa.Table) -> pa.Table:
    """Run all peeling rounds for one patch, given the removal rounds of points outside it in ``notices``."""
    ids = points["point_id"].to_pylist()
    spare_counts = points["spare"].to_pylist()
    rows_by_neighbor = defaultdict(list)
    for row, neighbor_ids in enumerate(points["supports"].to_pylist()):
        for neighbor_id in neighbor_ids:
            rows_by_neighbor[neighbor_id].append(row)
    removal_rounds = {
        row: 1 for row, spare_count in enumerate(spare_counts) if spare_count < 0
    }
    removal_heap = [(1, ids[row]) for row in removal_rounds]
    removal_heap += zip(
        notices["removed_in"].to_pylist(), notices["point_id"].to_pylist()
    )
    heapq.heapify(removal_heap)
    while removal_heap:
        current_round, removed_id = heapq.heappop(removal_heap)
        for row in rows_by_neighbor[removed_id]:
            spare_counts[row] -= 1
            if spare_counts[row] == -1:
                removal_rounds[row] = current_round + 1
                heapq.heappush(removal_heap, (current_round + 1, ids[row]))
    removed_points = points.select([*_PATCH_COLUMNS, "point_id", "x", "y"]).take(
        pa.array(list(removal_rounds), pa.int64())
    )
    return removed_points.append_column(
        "removed_in", pa.array(list(removal_rounds.values()), pa.int64())
    )


def _find_removal_candidates(
    points: DataFrame, radius: float, min_neighbors: int
) -> DataFrame:
    """Return the removable points, with their removable neighbors (``supports``) and neighbor surplus (``spare``).

    Points in a clique cell with more than ``min_neighbors`` points are mutual neighbors and are never removed.
    The others are sparse, which bounds both the length of ``supports`` and the number of points in a patch.
    """
    points_with_cells = points.select(
        "point_id", "x", "y", *clique_cell_columns(radius)
    )
    cell_counts = count_rows(points_with_cells, "cell_size", CELL_COLUMNS)
    sparse_flags = cell_counts.select(
        *CELL_COLUMNS, (col("cell_size") <= min_neighbors).alias("sparse")
    )
    flagged_points = materialize(
        salted_join(points_with_cells, sparse_flags, CELL_COLUMNS).drop(*CELL_COLUMNS)
    )
    is_removable_neighbor = col("other_sparse") & (
        col("other_point_id") != col("point_id")
    )
    return (
        distance_join(
            flagged_points.filter("sparse").drop("sparse"), flagged_points, radius
        )
        .groupBy("point_id", "x", "y")
        .agg(
            (count("*") - 1 - min_neighbors).alias("spare"),
            collect_list(when(is_removable_neighbor, col("other_point_id"))).alias(
                "supports"
            ),
        )
        .filter(col("spare") < array_size("supports"))
    )


def peel_outliers(points: DataFrame, radius: float, min_neighbors: int) -> DataFrame:
    """Return each unique ``point_id`` with its 1-based removal round as ``removed_in``, or null if never removed."""
    require_integer("min_neighbors", min_neighbors)
    patch_side = PATCH_RADII * radius
    overlap = OVERLAP_RADII * radius

    def replicate_to_patches(df: DataFrame, margin: float) -> DataFrame:
        for patch, axis in zip(_PATCH_COLUMNS, "xy"):
            df = df.withColumn(
                patch,
                explode_buckets(col(axis) - margin, col(axis) + margin, patch_side),
            )
        return df

    def is_within_patch(margin: float) -> Column:
        within_x, within_y = (
            col(patch).between(
                bucket(col(axis) - margin, patch_side),
                bucket(col(axis) + margin, patch_side),
            )
            for patch, axis in zip(_PATCH_COLUMNS, "xy")
        )
        return within_x & within_y

    candidates = materialize(
        replicate_to_patches(
            _find_removal_candidates(points, radius, min_neighbors), overlap
        )
    )
    notices = (
        points.sparkSession.range(0)
        .select(["id"] * 4)
        .toDF(*_PATCH_COLUMNS, "point_id", "removed_in")
    )
    pending_points = candidates
    pending_notices = notices
    pass_results = []
    while True:
        patches = pending_points.groupBy(_PATCH_COLUMNS).cogroup(
            pending_notices.groupBy(_PATCH_COLUMNS)
        )
        pass_results.append(
            materialize(
                patches.applyInArrow(_peel_patch, _REMOVAL_SCHEMA).filter(
                    is_within_patch(0)
                )
            )
        )
        new_notices = replicate_to_patches(
            pass_results[-1], overlap + 2 * radius
        ).filter(~is_within_patch(overlap))
        notices = materialize(
            union_by_name(notices.withColumn("known", col("removed_in")), new_notices)
            .groupBy(*_PATCH_COLUMNS, "point_id")
            .agg(F.min("removed_in").alias("removed_in"), F.min("known").alias("known"))
        )
        updated_patches = notices.filter(
            ~col("known").eqNullSafe(col("removed_in"))
        ).select(_PATCH_COLUMNS)
        if updated_patches.isEmpty():
            break
        pending_points, pending_notices = (
            df.join(updated_patches, _PATCH_COLUMNS, "left_semi")
            for df in (candidates, notices)
        )
    removal_rounds = (
        union_by_name(*pass_results)
        .groupBy("point_id")
        .agg(F.min("removed_in").alias("removed_in"))
    )
    return points.select("point_id").join(removal_rounds, "point_id", "left")
