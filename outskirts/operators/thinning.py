"""Downsample a point set to representatives that are at least a radius apart and cover every point within that radius.

The algorithm iterates over the points that no representative covers yet. Each small cell contributes one candidate, so
dense regions are reduced before the shuffle and each patch of cells has a bounded number of candidates. Every patch
selects greedily among its own. A margin as wide as the radius is excluded between patches, so their selections cannot
conflict, and the patches shift on each iteration, so no point falls in a margin three times in a row. Each candidate is
either selected or covered by a new representative, and only a few of those fit around a cell, so the number of
iterations does not grow with the table size.
"""

import math
from collections import defaultdict
from itertools import count, product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, min_by, pmod, struct

from outskirts.functions.geometry import CELL_COLUMNS, bucket
from outskirts.operators.frames import count_rows, union_by_name
from outskirts.operators.neighbors import distance_join
from outskirts.sources.scratch import materialize
from outskirts.validation import require_radius

# Patch width in cells. A margin is at most eight cells wide, and three margins must fit side by side.
PATCH_CELLS = 384


def _select_independent_set(
    points: DataFrame, radius: float, iteration: int
) -> DataFrame:
    """Select one iteration's representatives, at least ``radius`` apart, from points with ``id``, ``x`` and ``y``."""
    # Use a power of two so that dividing coordinates is exact in floating point.
    cell_width = 2.0 ** math.floor(math.log2(radius / 4))
    margin_cells = math.ceil(radius / cell_width)
    shift = iteration % 3 * (PATCH_CELLS // 3)

    def select_greedily(candidates: pa.Table) -> pa.Table:
        candidates, selected_by_block, selected_indices = (
            candidates.sort_by("id"),
            defaultdict(list),
            [],
        )
        blocks = (
            (candidates[name].to_numpy() // margin_cells).tolist()
            for name in CELL_COLUMNS
        )
        for row_index, (x, y, i, j) in enumerate(
            zip(candidates["x"].to_pylist(), candidates["y"].to_pylist(), *blocks)
        ):
            neighbors = (
                point
                for block in product((i, i - 1, i + 1), (j, j - 1, j + 1))
                for point in selected_by_block.get(block, ())
            )
            if not any(
                (x - u) * (x - u) + (y - v) * (y - v) < radius * radius
                for u, v in neighbors
            ):
                selected_by_block[i, j].append((x, y))
                selected_indices.append(row_index)
        return candidates.select(["id", "x", "y"]).take(selected_indices)

    points_with_cell = points.withColumns(
        {
            name: bucket(col(axis), cell_width) + shift
            for axis, name in zip("xy", CELL_COLUMNS)
        }
    )
    offsets_in_patch = [pmod(name, lit(PATCH_CELLS)) for name in CELL_COLUMNS]
    candidates = points_with_cell.filter(
        least(*offsets_in_patch) >= margin_cells
    ).groupBy(*CELL_COLUMNS)
    candidates = candidates.agg(
        F.min("id").alias("id"), *(min_by(axis, "id").alias(axis) for axis in "xy")
    )
    patch_origin = {
        f"first_{name}": col(name) - offset
        for name, offset in zip(CELL_COLUMNS, offsets_in_patch)
    }
    return (
        candidates.withColumns(patch_origin)
        .groupBy(*patch_origin)
        .applyInArrow(select_greedily, "id bigint, x double, y double")
    )


def _select_representatives(points: DataFrame, radius: float) -> DataFrame:
    selections = []
    for iteration in count():
        selections.append(
            materialize(_select_independent_set(points, radius, iteration))
        )
        covered_ids = distance_join(selections[-1], points, radius).select(
            col("other_id").alias("id")
        )
        points = materialize(points.join(covered_ids, "id", "left_anti"))
        if points.isEmpty():
            return union_by_name(*selections)


def thin_points(points: DataFrame, key: str, radius: float) -> DataFrame:
    """Return one row per integer ``key``, with ``x``, ``y``, its nearest representative ``kept_id``, and a ``weight``.

    Representatives are at least ``radius`` apart, and every point is closer than that to one, so an isolated point is
    always a representative. Ties go to the lowest key, and a representative is assigned to itself. Its weight is the
    number of input rows assigned to it; all other points have weight 0. Rows with the same key must be exact
    duplicates, and each counts toward the weight.
    """
    require_radius(radius)
    deduplicated = materialize(
        count_rows(
            points.select(col(key).cast("long").alias("id"), "x", "y"),
            "n",
            ["id", *"xy"],
        )
    )
    representatives = _select_representatives(deduplicated.drop("n"), radius)
    assignments = materialize(
        distance_join(representatives, deduplicated, radius)
        .groupBy(*(col(f"other_{name}") for name in deduplicated.columns))
        .agg(F.min(struct("squared_distance", "id"))["id"])
        .toDF(*deduplicated.columns, "kept_id")
    )
    weights = assignments.groupBy("kept_id").agg(F.sum("n")).toDF("id", "weight")
    weighted = assignments.join(weights, "id", "left").fillna(0, "weight")
    return weighted.select(col("id").alias(key), "x", "y", "kept_id", "weight")
