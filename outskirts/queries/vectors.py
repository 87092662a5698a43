"""Outlier detection and scoring for vectors with more than two dimensions."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from outskirts.models import isolation, kmeans, mahalanobis
from outskirts.operators import nearest, vectors
from outskirts.plans.cleaning import quarantine_invalid_vectors, impute_vectors
from outskirts.sources.scratch import new_scratch_path
from outskirts.sources.tables import read_table

FEATURE_DIMS = 8
FEATURE_RADIUS = 1.0
EMBEDDING_DIMS = 64
EMBEDDING_RADIUS = 1.2
MIN_NEIGHBORS = 3
NUM_CLUSTERS = 8
APPROXIMATION_FACTOR = 1.25


def _read_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.filter_valid_vectors(
        read_table(spark, data_dir, "feature_vectors"),
        "vector_id",
        "coords",
        FEATURE_DIMS,
    )


def _rename_to_vector_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id", "vector_id")


def vector_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feature vectors with too few neighbors, quarantining invalid rows."""
    raw_vectors = read_table(spark, data_dir, "feature_vectors")
    valid_vectors = quarantine_invalid_vectors(
        raw_vectors,
        "vector_id",
        "coords",
        FEATURE_DIMS,
        new_scratch_path(spark, "vectors"),
    )
    return _rename_to_vector_id(
        vectors.find_vector_outliers(
            valid_vectors, FEATURE_DIMS, FEATURE_RADIUS, MIN_NEIGHBORS
        )
    )


def vector_gap_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute invalid feature vector elements from the three nearest complete vectors and store the result."""
    raw_vectors = read_table(spark, data_dir, "feature_vectors")
    output_dir = new_scratch_path(spark, "filled")
    return impute_vectors(
        raw_vectors, "vector_id", "coords", FEATURE_DIMS, MIN_NEIGHBORS, output_dir
    )


def vector_outlier_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each outlier feature vector, report which single dimension, if any, can be dropped to make it an inlier."""
    features = _read_feature_vectors(spark, data_dir)
    return _rename_to_vector_id(
        vectors.explain_outliers(features, FEATURE_DIMS, FEATURE_RADIUS, MIN_NEIGHBORS)
    )


def embedding_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each embedding's capped neighbor count and outlier flag using exact search."""
    raw_embeddings = read_table(spark, data_dir, "embeddings")
    valid_embeddings = vectors.filter_valid_vectors(
        raw_embeddings, "vec_id", "embedding", EMBEDDING_DIMS, limit=math.inf
    )
    counts = vectors.count_vector_neighbors(
        valid_embeddings, EMBEDDING_DIMS, EMBEDDING_RADIUS, MIN_NEIGHBORS + 1
    )
    return counts.withColumnRenamed("id", "vec_id").withColumn(
        "is_outlier", col("neighbors") < MIN_NEIGHBORS
    )


def approx_vector_knn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each feature vector's 3-NN distance, never underestimating and overestimating by at most 25%."""
    features = _read_feature_vectors(spark, data_dir)
    distances = nearest.compute_knn_distances(
        features, FEATURE_DIMS, APPROXIMATION_FACTOR, mth_distance=MIN_NEIGHBORS
    )
    return _rename_to_vector_id(distances)


def kmeans_vector_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feature vector by distance to its k-means centroid (k=8), a cheap proxy for counting neighbors."""
    return _rename_to_vector_id(
        kmeans.kmeans_scores(
            _read_feature_vectors(spark, data_dir), FEATURE_DIMS, NUM_CLUSTERS
        )
    )


def mahalanobis_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature vector's squared Mahalanobis distance, which accounts for scale and correlation."""
    return _rename_to_vector_id(
        mahalanobis.mahalanobis_scores(
            _read_feature_vectors(spark, data_dir), FEATURE_DIMS
        )
    )


def isolation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature vector's isolation forest score, which needs no radius parameter."""
    return _rename_to_vector_id(
        isolation.isolation_scores(_read_feature_vectors(spark, data_dir), FEATURE_DIMS)
    )
