"""Parameter tuning and classification using manually reviewed pickup positions as labels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from outskirts.models.bad_positions import get_latest_reviews, score_positions
from outskirts.operators.sweeps import evaluate_param_grid
from outskirts.queries.inputs import (
    PICKUP_MIN_NEIGHBORS,
    PICKUP_RADIUS,
    SWEEP_RADII,
    SWEEP_THRESHOLDS,
    load_pickup_points,
)
from outskirts.sources.tables import read_table

TRAIN_BEFORE = datetime(2025, 3, 13)


def tuned_outlier_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each radius and threshold against the review labels and flag the combination with the best F1."""
    points = load_pickup_points(spark, data_dir, "pickup_id")
    labeled = points.distinct().join(
        get_latest_reviews(read_table(spark, data_dir, "pickup_reviews")), "pickup_id"
    )
    return evaluate_param_grid(points, labeled, SWEEP_RADII, SWEEP_THRESHOLDS)


def bad_position_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each pickup's position is wrong, holding out reviews from ``TRAIN_BEFORE`` on."""
    points = load_pickup_points(spark, data_dir, "pickup_id", "device_id")
    reviews = read_table(spark, data_dir, "pickup_reviews")
    return score_positions(
        points, reviews, PICKUP_RADIUS, PICKUP_MIN_NEIGHBORS, TRAIN_BEFORE
    )
