"""Grid aggregations of the point tables and approximate outlier detection without pairwise distances."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.functions.geometry import (
    CELL_COLUMNS,
    SIGNED,
    TRUNCATE,
    cell_columns,
    cell_side,
)
from outskirts.operators import estimates, grid, sweeps
from outskirts.operators.frames import count_rows, repartition_evenly
from outskirts.operators.points import profile_points
from outskirts.queries.inputs import (
    TOP_N_LARGE,
    PICKUP_MIN_NEIGHBORS,
    PICKUP_RADIUS,
    SURVEY_RADIUS,
    TOP_N_SMALL,
    SWEEP_RADII,
    SWEEP_THRESHOLDS,
    load_pickup_points,
    load_survey_points,
)
from outskirts.sources.tables import read_table


def point_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickups with valid coordinates, including duplicates."""
    return count_rows(load_pickup_points(spark, data_dir), "n_points")


def spread_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the survey points evenly across the available cores."""
    return repartition_evenly(load_survey_points(spark, data_dir))


def point_set_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each fleet's row, point and distinct position counts and bounding box, to help choose a radius."""
    return profile_points(read_table(spark, data_dir, "pickups"), ["fleet"])


def point_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each survey point's cell under both signed and truncating indexing."""
    side = cell_side(SURVEY_RADIUS)
    cells = load_survey_points(spark, data_dir).select(
        "point_id", *cell_columns(side, SIGNED), *cell_columns(side, TRUNCATE)
    )
    return cells.toDF("point_id", *CELL_COLUMNS, "trunc_i", "trunc_j")


def cell_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickups in each non-empty cell."""
    return grid.cell_sizes(load_pickup_points(spark, data_dir), PICKUP_RADIUS)


def cell_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count survey points in each non-empty cell's 3x3 and 7x7 neighborhoods, reusable for any threshold."""
    return grid.add_neighborhood_totals(
        grid.cell_sizes(load_survey_points(spark, data_dir), SURVEY_RADIUS)
    )


def cell_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-empty pickup cell's neighborhood totals and class: sure outlier, uncertain or inlier."""
    return grid.classify_cells(cell_sizes(spark, data_dir), PICKUP_MIN_NEIGHBORS)


def approx_outlier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickups classified as sure outliers and as uncertain."""
    return grid.compute_outlier_bounds(
        cell_sizes(spark, data_dir), PICKUP_MIN_NEIGHBORS
    )


def suspect_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickups in sure outlier or uncertain cells, as candidates for inspection or an exact check."""
    return grid.suspect_points(
        load_pickup_points(spark, data_dir, "pickup_id"),
        PICKUP_RADIUS,
        PICKUP_MIN_NEIGHBORS,
    )


def smallest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five non-empty cells with the fewest pickups."""
    return grid.find_smallest_cells(cell_sizes(spark, data_dir), TOP_N_SMALL).select(
        "place", *CELL_COLUMNS, "cell_size"
    )


def hotspot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 local density peaks, which can reveal devices stuck reporting one position."""
    return grid.find_hotspots(cell_sizes(spark, data_dir), TOP_N_LARGE)


def approx_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the grid's outlier bounds for each combination of five radii and three thresholds."""
    return sweeps.sweep_bounds(
        load_pickup_points(spark, data_dir), SWEEP_RADII, SWEEP_THRESHOLDS
    )


def grid_refinement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outlier bounds at each grid resolution as the cell side is halved three times."""
    return grid.compute_refined_bounds(
        load_pickup_points(spark, data_dir),
        PICKUP_RADIUS,
        PICKUP_MIN_NEIGHBORS,
        halvings=3,
    )


def approx_occupied_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of non-empty cells for each radius, to size a grid run in advance."""
    return estimates.estimate_occupied_cells(
        load_pickup_points(spark, data_dir), SWEEP_RADII
    )


def approx_neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each distinct pickup's uncapped neighbor count, for use as a density score."""
    neighbor_counts = estimates.estimate_neighbors(
        load_pickup_points(spark, data_dir, "pickup_id"), PICKUP_RADIUS
    )
    return neighbor_counts.select("pickup_id", "neighbors").distinct()


def estimated_outlier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of pickups that are exact outliers, to within 0.5 percentage points."""
    return estimates.estimate_outlier_share(
        load_pickup_points(spark, data_dir), PICKUP_RADIUS, PICKUP_MIN_NEIGHBORS
    )
