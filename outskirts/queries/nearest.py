"""Nearest-neighbor outlier scores for the point tables, with no limit on the search radius."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from outskirts.operators import nearest
from outskirts.operators.neighbors import outliers
from outskirts.operators.tiles import xy_to_coords
from outskirts.queries.inputs import (
    TOP_N_LARGE,
    PICKUP_MIN_NEIGHBORS,
    SURVEY_MIN_NEIGHBORS,
    SURVEY_RADIUS,
    load_pickup_points,
    load_survey_points,
)
from outskirts.sources.scratch import materialize

LOF_NEIGHBORS = 10
OUTLIER_FRACTION = Fraction(2, 100)


def knn_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each survey point's 1-NN and 3-NN distances; it is an outlier at any radius up to the latter."""
    points = xy_to_coords(load_survey_points(spark, data_dir), "point_id")
    distances = nearest.compute_knn_distances(
        points, 2, nearest_distance=1, mth_distance=SURVEY_MIN_NEIGHBORS
    )
    return distances.withColumnRenamed("id", "point_id")


def top_knn_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 pickups by 10-NN distance, which also ranks pickups tied at a neighbor count of zero."""
    points = xy_to_coords(load_pickup_points(spark, data_dir, "pickup_id"), "pickup_id")
    return nearest.find_top_knn_outliers(
        points, 2, PICKUP_MIN_NEIGHBORS, TOP_N_LARGE
    ).toDF("place", "pickup_id", "mth_distance")


def radius_for_outlier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest radius, in steps of 0.001 up to 1, at which at most 2% of the pickups are outliers."""
    points = xy_to_coords(load_pickup_points(spark, data_dir, "pickup_id"), "pickup_id")
    return nearest.find_min_radius(points, 2, PICKUP_MIN_NEIGHBORS, OUTLIER_FRACTION)


def nearest_inlier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest inlier to each survey outlier and the distance between them."""
    points = load_survey_points(spark, data_dir)
    outlier_points = materialize(outliers(points, SURVEY_RADIUS, SURVEY_MIN_NEIGHBORS))
    inliers = points.join(outlier_points, "point_id", "left_anti")
    matches = nearest.find_nearest_point(
        xy_to_coords(outlier_points, "point_id"), xy_to_coords(inliers, "point_id"), 2
    )
    return matches.toDF("point_id", "inlier_id", "distance")


def local_outlier_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each survey point's local outlier factor (k=10), for clusters whose densities suit no single radius."""
    points = xy_to_coords(load_survey_points(spark, data_dir), "point_id")
    return nearest.local_outlier_factors(points, 2, LOF_NEIGHBORS).toDF(
        "point_id", "factor"
    )
