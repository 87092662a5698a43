"""Approximate k-center clustering: choose centers that minimize the maximum distance to the nearest center.

Farthest-first traversal (Gonzalez, 1985) leaves every point nearer to a center than the two closest centers are to
each other, but takes one pass per center. Here it runs on a summary with one point per occupied grid cell. That adds
at most a cell's diagonal to any distance, so the grid is refined until the diagonal is under half the centers'
separation. Until then only a few cells fit around each center, which bounds the summary size regardless of table size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    get,
    lit,
    min_by,
    sqrt,
    zip_with,
)

from outskirts.functions.geometry import COORDINATE_LIMIT, squared_distance
from outskirts.operators.points import bounding_box_aggs
from outskirts.validation import require_integer

# Maximum number of summary rows collected to the driver per center.
CELLS_PER_CENTER = 4096
# Slightly below 0.5 to allow for rounding error.
_CELL_DIAGONAL_RATIO = 0.499


def _summarize(points: DataFrame, key: str, side: float) -> pa.Table:
    """Collect the point with the lowest key and the bounding box of the points in each occupied cell."""
    corners = [(col(axis) - col(axis) % side).alias(f"corner_{axis}") for axis in "xy"]
    min_key_aggs = [
        F.min(key).alias("center_id"),
        *(min_by(axis, key).alias(axis) for axis in "xy"),
    ]
    return (
        points.groupBy(*corners)
        .agg(*min_key_aggs, *bounding_box_aggs())
        .toArrow()
        .sort_by("center_id")
    )


def _farthest_first_traversal(
    x: np.ndarray, y: np.ndarray, k: int
) -> tuple[list[int], float]:
    """Pick ``k`` of the distinct positions; return their indices and minimum separation (0 if there are too few)."""
    indices = []
    min_distances = np.full(len(x), np.inf)
    separation = math.inf
    for _ in range(min(k, len(x))):
        indices.append(farthest := int(min_distances.argmax()))
        separation = min_distances[farthest]
        min_distances = np.minimum(
            min_distances, np.hypot(x - x[farthest], y - y[farthest])
        )
    return indices, separation if len(indices) == k else 0.0


def choose_centers(points: DataFrame, key: str, k: int) -> DataFrame:
    """Return ``center_id``, ``x`` and ``y`` of ``k`` points at distinct positions, or one per position if fewer exist.

    No point is farther from its nearest center than 1.5 times the distance between the two closest centers, which
    gives a 3-approximation. The input is scanned several times. Rows with the same ``key`` must be exact duplicates.
    """
    require_integer("k", k, at_least=1)
    side = COORDINATE_LIMIT
    while True:
        cells = _summarize(points, key, side)
        indices, separation = _farthest_first_traversal(
            cells["x"].to_numpy(), cells["y"].to_numpy(), k
        )
        widths = [
            cells[f"max_{axis}"].to_numpy() - cells[f"min_{axis}"].to_numpy()
            for axis in "xy"
        ]
        if np.hypot(*widths).max(initial=0) <= _CELL_DIAGONAL_RATIO * separation:
            centers = cells.select(["center_id", "x", "y"]).take(
                pa.array(indices, pa.int64())
            )
            return points.sparkSession.createDataFrame(centers)
        # Cells along the axes are twice as wide, so at least three subdivisions are needed to guarantee they shrink.
        subdivisions = max(3, math.isqrt(CELLS_PER_CENTER * k // len(cells)) - 1)
        side = max(float(np.max(widths)) / subdivisions, math.ulp(0))


def assign_centers(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Add the ``center_id`` and ``distance`` of the nearest center, breaking ties by lowest id.

    The centers, which must be few, are inlined in the query plan as literals, so the points are not shuffled.
    If there are no centers, both columns are null.
    """
    center_rows = sorted(centers.select("center_id", "x", "y").collect())
    ids, xs, ys = (
        lit([center[name] for center in center_rows]).cast(
            f"array<{centers.schema[name].dataType.simpleString()}>"
        )
        for name in ("center_id", "x", "y")
    )
    sq_distances = zip_with(
        xs, ys, lambda x, y: squared_distance(col("x"), col("y"), x, y)
    )
    min_sq = array_min("_squares")
    nearest = {
        "center_id": get(ids, array_position("_squares", min_sq).cast("int") - 1),
        "distance": sqrt(min_sq),
    }
    return (
        points.withColumn("_squares", sq_distances)
        .withColumns(nearest)
        .drop("_squares")
    )
