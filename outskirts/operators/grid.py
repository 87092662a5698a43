"""Bounds on the number of outliers from cell counts alone, without measuring any distance.

With cells of side ``radius / (2 * sqrt(2))``, everything in a point's 3x3 block of cells is a neighbor and
nothing outside its 7x7 block is (Knorr and Ng, "Algorithms for Mining Distance-Based Outliers in Large
Datasets", VLDB 1998). Where a function takes ``by``, each group of those columns is a point set of its own.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    greatest,
    inline,
    lit,
    shiftright,
    struct,
    when,
)

from outskirts.functions.aggregates import total
from outskirts.functions.geometry import (
    CELL_COLUMNS,
    INLIER,
    SIGNED,
    SURE_OUTLIER,
    UNCERTAIN,
    Radius,
    cell_class,
    cell_columns,
    cell_side,
)
from outskirts.operators.frames import (
    sum_by_key,
    count_rows,
    top_n_per_group,
    build_param_grid,
)
from outskirts.operators.skew import salted_join
from outskirts.operators.stencils import (
    Stencil,
    join_nearby_cells,
    filter_to_nearby_patches,
    square_stencil,
    aggregate_stencils,
)
from outskirts.validation import require_integer

CELL_SIZES_SCHEMA = "cell_i bigint, cell_j bigint, cell_size bigint"


def assign_cells(points: DataFrame, radius: Radius, rule: str = SIGNED) -> DataFrame:
    """Add each point's ``cell_i`` and ``cell_j``."""
    return points.select("*", *cell_columns(cell_side(radius), rule))


def cell_sizes(
    points: DataFrame, radius: Radius, rule: str = SIGNED, by: Sequence[str] = ()
) -> DataFrame:
    """The number of points in each non-empty cell, as ``cell_size``."""
    return count_rows(
        assign_cells(points, radius, rule), "cell_size", [*by, *CELL_COLUMNS]
    )


def add_neighborhood_totals(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``n3`` and ``n7``: the points in the 3x3 and 7x7 blocks centered on each cell."""
    return aggregate_stencils(cells, by, n3=square_stencil(1), n7=square_stencil(3))


def classify_cells(
    cells: DataFrame, min_neighbors: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add the neighborhood totals and the ``cell_class`` that follows from them."""
    require_integer("min_neighbors", min_neighbors)
    verdict = cell_class(col("n3"), col("n7"), min_neighbors)
    return add_neighborhood_totals(cells, by).withColumn("cell_class", verdict)


def compute_outlier_bounds(
    cells: DataFrame, min_neighbors: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count all points, those that surely are outliers, and those that may be."""
    return (
        classify_cells(cells, min_neighbors, by)
        .groupBy(*by)
        .agg(
            total("cell_size").alias("n_points"),
            total("cell_size", col("cell_class") == SURE_OUTLIER).alias(
                "sure_outliers"
            ),
            total("cell_size", col("cell_class") == UNCERTAIN).alias(
                "uncertain_points"
            ),
        )
    )


def compute_bounds_by_threshold(
    cells: DataFrame, thresholds: DataFrame, by: Sequence[str]
) -> DataFrame:
    """``n_cells`` and the outlier bounds for each row of ``thresholds``, which holds ``by`` and ``m``.

    A cell's points turn suspect once ``m`` reaches ``n3`` and sure once it reaches ``n7``. Running sums over
    the distinct totals therefore answer any number of thresholds without repeating the cells for each.
    """
    turning_points = add_neighborhood_totals(cells, by).selectExpr(
        *by,
        "stack(2, n3, cell_size, 0L, 1L, n7, 0L, cell_size, 0L) AS (m, suspect, sure, cells)",
    )
    levels = sum_by_key(
        turning_points,
        thresholds.select(*by, "m", lit(1).alias("asked")),
        by=[*by, "m"],
    )
    so_far = Window.partitionBy(*by).orderBy("m")
    overall = so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bounds = {
        "n_cells": F.sum("cells").over(overall),
        "sure_outliers": F.sum("sure").over(so_far),
        "uncertain_points": F.sum(col("suspect") - col("sure")).over(so_far),
    }
    return levels.withColumns(bounds).filter(col("asked") > 0).select(*by, "m", *bounds)


def suspect_points(points: DataFrame, radius: float, min_neighbors: int) -> DataFrame:
    """The points that the grid cannot clear, with their cell and its class. Every outlier is among them."""
    suspect = classify_cells(cell_sizes(points, radius), min_neighbors).filter(
        col("cell_class") != INLIER
    )
    return salted_join(assign_cells(points, radius), suspect, CELL_COLUMNS).select(
        *points.columns, *CELL_COLUMNS, "cell_class"
    )


def find_suspect_probes(
    probes: DataFrame, cells: DataFrame, radius: float, min_neighbors: int
) -> DataFrame:
    """The probes that a grid of known points cannot clear, each judged as the only point added to it."""
    placed = assign_cells(probes, radius)
    touching = (
        greatest(*(F.abs(col(index) - col(f"other_{index}")) for index in CELL_COLUMNS))
        <= 1
    )
    suspect = (
        join_nearby_cells(
            placed.select(*CELL_COLUMNS).distinct(),
            filter_to_nearby_patches(placed, cells, reach=3),
            reach=3,
            how="left",
        )
        .groupBy(*CELL_COLUMNS)
        .agg(
            (total("other_cell_size", touching) + 1).alias("n3"),
            (total("other_cell_size") + 1).alias("n7"),
        )
        .withColumn("cell_class", cell_class(col("n3"), col("n7"), min_neighbors))
        .filter(col("cell_class") != INLIER)
    )
    return salted_join(placed, suspect, CELL_COLUMNS)


def find_smallest_cells(
    cells: DataFrame, limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """The cells that hold the fewest points, with their ``place``; ties go to the lowest indexes."""
    return top_n_per_group(cells, limit, ["cell_size", *CELL_COLUMNS], by)


def find_hotspots(cells: DataFrame, limit: int) -> DataFrame:
    """The most crowded separate spots, ranked by ``n7``.

    A spot is a cell that is the largest of its 7x7 block, ties going to the lowest indexes, so that one
    crowd does not fill the list with its own flanks.
    """
    around = aggregate_stencils(
        cells,
        n7=square_stencil(3),
        largest=square_stencil(3, "max"),
        at_lower_i=Stencil("max", range(-3, 0), range(-3, 4)),
        at_lower_j=Stencil("max", range(0, 1), range(-3, 0)),
    )
    peaks = around.filter(
        "cell_size = largest AND cell_size > greatest(at_lower_i, at_lower_j)"
    )
    return top_n_per_group(peaks, limit, [desc("n7"), *CELL_COLUMNS]).select(
        "place", *CELL_COLUMNS, "cell_size", "n7"
    )


def compute_refined_bounds(
    points: DataFrame, radius: float, min_neighbors: int, halvings: int = 3
) -> DataFrame:
    """The outlier bounds with the cell side halved 0, 1, ... ``halvings`` times, one row for each.

    Smaller cells follow the circle around a point more closely. They nest in the larger ones, so a single
    count at the finest level serves all, and only cells that the plain grid cannot clear are looked at again.
    """
    require_integer("halvings", halvings, at_least=0)
    levels = range(halvings + 1)
    fine = count_rows(
        points.select(*cell_columns(cell_side(radius) / 2**halvings)),
        "cell_size",
        CELL_COLUMNS,
    )
    nested = fine.select(
        struct("*").alias("fine"),
        *(shiftright(index, halvings).alias(index) for index in CELL_COLUMNS),
    )
    coarse = nested.groupBy(*CELL_COLUMNS).agg(
        F.sum("fine.cell_size").alias("cell_size")
    )
    uncleared = aggregate_stencils(coarse, n3=square_stencil(1)).filter(
        col("n3") <= min_neighbors
    )
    pairs = join_nearby_cells(
        nested.join(uncleared, list(CELL_COLUMNS), "left_semi"), nested, reach=3
    )

    def totals_at(level: int) -> list[Column]:
        shift, limit = halvings - level, 8 * 4**level
        a, b = (
            F.abs(
                shiftright(f"fine.{index}", shift)
                - shiftright(f"other_fine.{index}", shift)
            )
            for index in CELL_COLUMNS
        )
        gap_a = greatest(a - 1, lit(0))
        gap_b = greatest(b - 1, lit(0))
        return [
            total(
                "other_fine.cell_size", (a + 1) * (a + 1) + (b + 1) * (b + 1) <= limit
            ).alias(f"near_{level}"),
            total("other_fine.cell_size", gap_a * gap_a + gap_b * gap_b < limit).alias(
                f"reachable_{level}"
            ),
        ]

    def bounds_at(level: int) -> Column:
        verdict = cell_class(
            col(f"near_{level}"), col(f"reachable_{level}"), min_neighbors
        )
        return struct(
            lit(level).cast("long").alias("halvings"),
            when(verdict == SURE_OUTLIER, col("cell_size")).alias("sure_outliers"),
            when(verdict == UNCERTAIN, col("cell_size")).alias("uncertain_points"),
        )

    totals = pairs.groupBy("fine.cell_i", "fine.cell_j", "fine.cell_size").agg(
        *(column for level in levels for column in totals_at(level))
    )
    bounds = totals.select(inline(array(*map(bounds_at, levels))))
    return sum_by_key(
        bounds, build_param_grid(points.sparkSession, halvings=levels), by=["halvings"]
    )
