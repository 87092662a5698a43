"""Spatial structure queries: dense regions, clustering, outlier peeling, representative points and tiling."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.operators import clusters
from outskirts.operators.grid import cell_sizes
from outskirts.operators.peeling import peel_outliers
from outskirts.plans.summaries import (
    cluster_inliers,
    write_points_by_tile,
    write_density_tree,
    write_thinned_points,
)
from outskirts.queries.inputs import (
    PICKUP_MIN_NEIGHBORS,
    PICKUP_RADIUS,
    SURVEY_MIN_NEIGHBORS,
    SURVEY_RADIUS,
    load_pickup_points,
    load_survey_points,
)
from outskirts.sources.scratch import new_scratch_path

NUM_CENTERS = 50
TILE_CAPACITY = 1000
# At PICKUP_RADIUS, four quadtree tiles at this level cover the entire valid coordinate range.
TOP_LEVEL = 38


def dense_cell_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of inlier cells, which mark the regions where pickups are expected."""
    return clusters.find_dense_regions(
        cell_sizes(load_pickup_points(spark, data_dir), PICKUP_RADIUS),
        PICKUP_MIN_NEIGHBORS,
    )


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the survey points by density, separating outliers into border points and noise."""
    return clusters.density_clusters(
        load_survey_points(spark, data_dir), SURVEY_RADIUS, SURVEY_MIN_NEIGHBORS
    )


def outlier_peeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove survey outliers iteratively until none remain and return the iteration that removed each point."""
    return peel_outliers(
        load_survey_points(spark, data_dir), SURVEY_RADIUS, SURVEY_MIN_NEIGHBORS
    )


def coverage_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each inlier pickup to the nearest of 50 stored centers, chosen to keep the maximum distance small."""
    points = load_pickup_points(spark, data_dir, "pickup_id")
    output_dir = new_scratch_path(spark, "coverage")
    return cluster_inliers(
        points,
        "pickup_id",
        PICKUP_RADIUS,
        PICKUP_MIN_NEIGHBORS,
        NUM_CENTERS,
        output_dir,
    )


def point_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thin pickups to at least one radius apart; return each pickup's representative and how many it represents."""
    points = load_pickup_points(spark, data_dir, "pickup_id")
    return write_thinned_points(
        points, "pickup_id", PICKUP_RADIUS, new_scratch_path(spark, "thinning")
    )


def balanced_point_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition pickups into quadtree tiles with a capacity of 1,000 and return each tile's point and margin counts."""
    points = load_pickup_points(spark, data_dir, "pickup_id")
    output_dir = new_scratch_path(spark, "tiles")
    return write_points_by_tile(
        points, PICKUP_RADIUS, TILE_CAPACITY, TOP_LEVEL, output_dir
    )


def density_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a spanning tree of the survey points whose edges below any radius connect the clusters at that radius."""
    points = load_survey_points(spark, data_dir)
    output_dir = new_scratch_path(spark, "hierarchy")
    return write_density_tree(points, "point_id", SURVEY_MIN_NEIGHBORS, output_dir)
