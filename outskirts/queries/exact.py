"""Exact outlier and neighbor count queries over the point tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from outskirts.functions.geometry import has_valid_coordinates
from outskirts.operators import neighbors, outlier_summaries, sweeps, vectors
from outskirts.operators.frames import count_rows, union_by_name
from outskirts.operators.points import filter_valid_points
from outskirts.operators.skew import sample_for_skew
from outskirts.operators.tiles import xy_to_coords
from outskirts.operators.timed import TimeWindow, find_spatiotemporal_outliers
from outskirts.queries.inputs import (
    PICKUP_MIN_NEIGHBORS,
    PICKUP_RADIUS,
    SURVEY_MIN_NEIGHBORS,
    SURVEY_RADIUS,
    TOP_N_SMALL,
    SWEEP_RADII,
    SWEEP_THRESHOLDS,
    TIMED_MIN_NEIGHBORS,
    load_pickup_points,
    load_survey_points,
)
from outskirts.sources.scratch import materialize
from outskirts.sources.tables import read_table

HALF_DAY = timedelta(hours=12)


def exact_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickups below the neighbor threshold, with their neighbor counts."""
    return neighbors.outliers(
        load_pickup_points(spark, data_dir, "pickup_id"),
        PICKUP_RADIUS,
        PICKUP_MIN_NEIGHBORS,
    )


def exact_outlier_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outliers among the survey points."""
    points = load_survey_points(spark, data_dir).select("x", "y")
    return count_rows(
        neighbors.outliers(points, SURVEY_RADIUS, SURVEY_MIN_NEIGHBORS), "n_outliers"
    )


def top_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five pickup outliers with the fewest neighbors, along with the total outlier count."""
    points = load_pickup_points(spark, data_dir, "pickup_id")
    ranked = outlier_summaries.find_most_isolated(
        points, PICKUP_RADIUS, PICKUP_MIN_NEIGHBORS, TOP_N_SMALL, ["pickup_id"]
    )
    return ranked.select("place", "pickup_id", "x", "y", "neighbors", "n_outliers")


def neighbor_counts_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup's neighbor count, capped at the threshold plus one."""
    points = load_pickup_points(spark, data_dir, "pickup_id")
    return neighbors.add_capped_neighbor_counts(
        points, PICKUP_RADIUS, PICKUP_MIN_NEIGHBORS + 1
    ).drop("x", "y")


def neighbor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the survey points' neighbor graph."""
    return neighbors.find_neighbor_pairs(
        load_survey_points(spark, data_dir), SURVEY_RADIUS
    )


def neighbor_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of survey point neighbor counts, with cumulative totals giving the outliers per threshold."""
    return vectors.neighbor_count_distribution(
        xy_to_coords(load_survey_points(spark, data_dir), "point_id"), 2, SURVEY_RADIUS
    )


def exact_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickup outliers for each combination of five radii and three thresholds."""
    return sweeps.sweep_outliers(
        load_pickup_points(spark, data_dir), SWEEP_RADII, SWEEP_THRESHOLDS
    )


def grid_exact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the uncertain points that are true outliers, and the outliers missed by truncated cell indexing."""
    return outlier_summaries.audit_grid(
        load_survey_points(spark, data_dir), SURVEY_RADIUS, SURVEY_MIN_NEIGHBORS
    )


def outliers_within_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickups that are outliers within their fleet, flagging those that are also global outliers."""
    points = load_pickup_points(spark, data_dir, "pickup_id", "fleet")
    params = PICKUP_RADIUS, PICKUP_MIN_NEIGHBORS
    fleet_outliers = neighbors.outliers(points, *params, by=["fleet"])
    flagged = outlier_summaries.flag_global_outliers(
        fleet_outliers, points, *params, name="overall_outlier"
    )
    return flagged.select(
        "pickup_id",
        "fleet",
        col("neighbors").alias("fleet_neighbors"),
        "overall_outlier",
    )


def spacetime_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickups with too few neighbors within 12 hours, flagging those that are outliers ignoring time."""
    points = load_pickup_points(spark, data_dir, "pickup_id", "event_time").filter(
        col("event_time").isNotNull()
    )
    params = PICKUP_RADIUS, TIMED_MIN_NEIGHBORS
    time_window = TimeWindow(before=HALF_DAY, after=HALF_DAY)
    sample = materialize(sample_for_skew(points))
    window_outliers = materialize(
        find_spatiotemporal_outliers(points, "pickup_id", *params, time_window, sample)
    )
    flagged = outlier_summaries.flag_global_outliers(
        window_outliers,
        points,
        *params,
        name="at_any_time",
        among=window_outliers,
        sample=sample
    )
    return flagged.select("pickup_id", "neighbors", "at_any_time")


def probe_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the probes that would be outliers among the pickups. The flag is null for invalid coordinates."""
    probes = read_table(spark, data_dir, "probe_points")
    reference_points = xy_to_coords(load_pickup_points(spark, data_dir))
    counts = vectors.count_known_neighbors(
        xy_to_coords(filter_valid_points(probes), "probe_id"),
        reference_points,
        2,
        PICKUP_RADIUS,
        PICKUP_MIN_NEIGHBORS + 1,
    )
    all_probes = union_by_name(
        counts.withColumnRenamed("id", "probe_id"),
        probes.filter(~has_valid_coordinates()).select("probe_id"),
    )
    return all_probes.withColumn("is_outlier", col("neighbors") < PICKUP_MIN_NEIGHBORS)


def device_outlier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup outlier rate per device, to help identify faulty devices."""
    points = load_pickup_points(spark, data_dir, "device_id")
    return outlier_summaries.compute_outlier_rates(
        points, PICKUP_RADIUS, PICKUP_MIN_NEIGHBORS, "device_id"
    )
