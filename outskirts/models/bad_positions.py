"""Predict the probability that a pickup's position is wrong, using manually reviewed pickups as labels."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    hypot,
    lit,
    log1p,
    when,
)

from outskirts.functions.clock import timestamp_ntz_literal
from outskirts.operators.frames import top_n_per_group
from outskirts.operators.neighbors import add_capped_neighbor_counts
from outskirts.operators.skew import lookup_join
from outskirts.sources.scratch import materialize

REGULARIZATION = 0.01
EXAMPLES_PER_TASK = 250_000
# Pseudocount of normal pickups per device, so that a single outlier does not dominate its outlier rate.
PRIOR_PICKUPS = 10


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return ``pickup_id``, ``is_bad`` and ``reviewed_at`` of each pickup's latest review with a non-null label."""
    labeled = reviews.filter(col("is_bad").isNotNull())
    latest = top_n_per_group(
        labeled, 1, [desc("reviewed_at"), desc("review_id")], ["pickup_id"]
    )
    return latest.select("pickup_id", "is_bad", "reviewed_at")


def build_position_features(
    pickups: DataFrame, radius: float, min_neighbors: int
) -> DataFrame:
    """Return one row per ``pickup_id`` with its capped ``neighbors`` count and ``features`` array. No labels are used.

    The features are the local density, the device's outlier rate, the distance from the device's centroid, and
    whether the position is (0, 0), which indicates a missing GPS fix.
    """
    neighbor_counts = add_capped_neighbor_counts(
        pickups.select("pickup_id", "device_id", "x", "y"), radius, min_neighbors + 1
    )
    neighbor_counts = materialize(neighbor_counts.distinct())
    is_outlier = col("neighbors") < min_neighbors
    at_origin = (col("x") == 0) & (col("y") == 0)
    device_stats = neighbor_counts.groupBy("device_id").agg(
        (count_if(is_outlier) / (count("*") + PRIOR_PICKUPS)).alias("outlier_rate"),
        *(
            avg(when(~is_outlier & ~at_origin, col(axis))).alias(f"usual_{axis}")
            for axis in "xy"
        ),
    )
    enriched = lookup_join(
        neighbor_counts, materialize(device_stats), ["device_id"], "left"
    )
    centroid_distance = (
        hypot(col("x") - col("usual_x"), col("y") - col("usual_y")) / radius
    )
    features = array(
        log1p("neighbors"),
        is_outlier.cast("double"),
        coalesce("outlier_rate", lit(0.0)),
        log1p(log1p(coalesce(centroid_distance, lit(0.0)))),
        centroid_distance.isNull().cast("double"),
        at_origin.cast("double"),
    )
    return enriched.select("pickup_id", "neighbors", features.alias("features"))


def _fit_logistic_regression(training_set: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression."""
    is_bad = col("is_bad")
    class_sizes = training_set.agg(count_if(is_bad), count_if(~is_bad)).first()
    if min(class_sizes) == 0:
        return 1 / (1 + col("neighbors"))
    examples = training_set.select(
        array_to_vector("features").alias("features"),
        is_bad.cast("double").alias("label"),
    )
    # Compact the sparse labeled rows into few partitions, since every optimizer iteration scans every partition.
    examples = examples.repartition(2 + sum(class_sizes) // EXAMPLES_PER_TASK)
    model = LogisticRegression(regParam=REGULARIZATION, tol=1e-3).fit(examples)
    margin = sum(
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-margin - model.intercept))


def score_positions(
    pickups: DataFrame,
    reviews: DataFrame,
    radius: float,
    min_neighbors: int,
    train_before: datetime,
) -> DataFrame:
    """Return a ``score`` from 0 to 1 for each ``pickup_id``, training only on reviews before ``train_before``.

    ``label_use`` indicates whether a pickup's label was used for training ('train'), held out ('test') or missing
    ('none'). If either class has no training examples, no model is fitted and pickups with fewer neighbors score higher.
    """
    reviewed_at = col("reviewed_at")
    is_before_cutoff = reviewed_at < timestamp_ntz_literal(train_before)
    label_use = (
        when(reviewed_at.isNull(), "none")
        .when(is_before_cutoff, "train")
        .otherwise("test")
    )
    dataset = materialize(
        build_position_features(pickups, radius, min_neighbors)
        .join(get_latest_reviews(reviews), "pickup_id", "left")
        .withColumn("label_use", label_use)
    )
    score = _fit_logistic_regression(dataset.filter(col("label_use") == "train"))
    return dataset.select("pickup_id", "label_use", score.alias("score"))
