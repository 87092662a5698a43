"""Check model scores against their mathematical definitions where possible, otherwise on held-out or injected outliers."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from outskirts.functions.clock import timestamp_ntz_literal
from outskirts.models import bad_positions, isolation, kmeans, mahalanobis
from outskirts.queries import exact_sql, learning, learning_sql, vectors
from outskirts.queries.inputs import load_pickup_points
from outskirts.sources.tables import SCHEMAS, read_table
from tests import brute_force
from tests.support import collect_by_key, make_df, run_sql, make_vectors_df


def feature_vectors(data_dir):
    valid_predicate = (
        "len(coords) = 8 AND len(list_filter(coords, lambda v: abs(v) < 1e9)) = 8"
    )
    ids, coords = run_sql(
        data_dir, f"FROM feature_vectors WHERE {valid_predicate}"
    ).columns
    return ids.to_pylist(), np.array(coords.to_pylist()).reshape(-1, 8)


def collect_in_id_order(df, ids):
    rows_by_id = collect_by_key(df)
    assert rows_by_id.keys() == set(ids)
    return (
        np.array([rows_by_id[key] for key in ids])
        .reshape(len(ids), len(df.columns) - 1)
        .T
    )


def assert_valid_kmeans(points, labels, distances, clusters):
    labels = labels.astype(int)
    assert set(labels) == set(range(min(clusters, len(np.unique(points, axis=0)))))
    assert len(np.unique(np.column_stack([points, labels]), axis=0)) == len(
        np.unique(points, axis=0)
    )
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    ).reshape(-1, points.shape[1])
    centroid_distances = np.sqrt(brute_force.squared_distances(points, centroids))
    assigned_distances = centroid_distances[np.arange(len(points)), labels]
    np.testing.assert_allclose(distances, assigned_distances, rtol=1e-9, atol=1e-9)
    assert (centroid_distances < assigned_distances[:, None]).any(
        axis=1
    ).sum() <= 0.01 * len(points)


def test_kmeans_scores(spark, data_dir):
    ids, points = feature_vectors(data_dir)
    assert_valid_kmeans(
        points,
        *collect_in_id_order(vectors.kmeans_vector_scores(spark, data_dir), ids),
        clusters=8,
    )


def test_kmeans_with_fewer_distinct_vectors_than_clusters(spark):
    points = np.array([(0.0, 0.0), (-0.0, 0.0), (0.1, 0.7), (5.0, 5.0)] * 3)
    assert_valid_kmeans(
        points,
        *collect_in_id_order(
            kmeans.kmeans_scores(make_vectors_df(spark, points), 2, 8), range(12)
        ),
        clusters=8,
    )


def test_kmeans_reinitializes_empty_clusters(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans,
        "_seed_centers",
        lambda *_: np.array([[0.0, 500.0, 900.0], [0.0, 0.0, 0.0]]),
    )
    points = np.array([(0, 0), (1, 0), (10, 0), (11, 0), (30, 0), (31, 0)], float)
    assert_valid_kmeans(
        points,
        *collect_in_id_order(
            kmeans.kmeans_scores(make_vectors_df(spark, points), 2, 3), range(6)
        ),
        clusters=3,
    )


def leverage_scores(points, rank):
    left_singular_vectors = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )[0][:, :rank]
    return len(points) * np.square(left_singular_vectors).sum(axis=1)


def test_mahalanobis_scores(spark, data_dir):
    ids, points = feature_vectors(data_dir)
    (scores,) = collect_in_id_order(vectors.mahalanobis_scores(spark, data_dir), ids)
    np.testing.assert_allclose(
        scores, leverage_scores(points, 8) if ids else [], rtol=1e-6
    )


def test_mahalanobis_is_invariant_to_scale_shift_and_redundant_dimensions(spark):
    base = np.random.default_rng(0).normal(size=(200, 2)).round(2)
    a, b = base.T
    points = np.column_stack([a * 1e-7, b * 1e6 + 5e8, a + b + 1000, np.full(200, 0.1)])
    (scores,) = collect_in_id_order(
        mahalanobis.mahalanobis_scores(make_vectors_df(spark, points), 4), range(200)
    )
    np.testing.assert_allclose(scores, leverage_scores(base, 2), rtol=1e-6)


@pytest.mark.parametrize(
    "points, expected", [([(1, 2, 3)], [0]), ([(1, 2, 3), (4, 0, 3)], [1, 1])]
)
def test_mahalanobis_with_fewer_vectors_than_dimensions(spark, points, expected):
    (scores,) = collect_in_id_order(
        mahalanobis.mahalanobis_scores(make_vectors_df(spark, points), 3),
        range(len(points)),
    )
    np.testing.assert_allclose(scores, expected)


def test_approx_knn_distances_within_error_bound(spark, data_dir):
    ids, points = feature_vectors(data_dir)
    (approx_distances,) = collect_in_id_order(
        vectors.approx_vector_knn_scores(spark, data_dir), ids
    )
    exact_distances = (
        brute_force.kth_neighbor_distances(points, 3) if ids else np.empty(0)
    )
    assert (exact_distances <= approx_distances).all() and (
        approx_distances <= 1.25 * exact_distances
    ).all()


def test_isolation_forest_scores_every_valid_vector(spark, data_dir):
    path_lengths, scores = collect_in_id_order(
        vectors.isolation_scores(spark, data_dir), feature_vectors(data_dir)[0]
    )
    assert (path_lengths >= 1).all() and ((0 < scores) & (scores < 1)).all()


def test_isolation_forest_detects_injected_outliers_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    points = make_vectors_df(
        spark, np.vstack([rng.uniform(-8, 8, (30, 5)), rng.normal(size=(2970, 5))])
    )
    _, scores = collect_in_id_order(isolation.isolation_scores(points, 5), range(3000))
    assert brute_force.roc_auc(scores, np.arange(3000) < 30) > 0.99
    assert (
        collect_in_id_order(
            isolation.isolation_scores(points.repartition(3), 5), range(3000)
        )[1]
        == scores
    ).all()


@pytest.mark.parametrize("copies", [1, 40])
def test_isolation_forest_gives_identical_vectors_neutral_score(spark, copies):
    _, scores = collect_in_id_order(
        isolation.isolation_scores(make_vectors_df(spark, [(1, 2)] * copies), 2),
        range(copies),
    )
    np.testing.assert_allclose(scores, 0.5)


def load_labeled_pickups(data_dir):
    return run_sql(
        data_dir,
        f"""SELECT DISTINCT pickup_id, neighbors, is_bad, CASE WHEN is_bad IS NULL THEN 'none'
                WHEN reviewed_at < TIMESTAMP '2025-03-13' THEN 'train' ELSE 'test' END AS expected_use
            FROM ({exact_sql.NEIGHBOR_COUNTS_CAPPED}) LEFT JOIN {learning_sql.LATEST_REVIEWS} USING (pickup_id)""",
    ).to_pandas()


def classify_and_join_labels(spark, data_dir):
    scored_pdf = learning.bad_position_classifier(spark, data_dir).toArrow().to_pandas()
    return load_labeled_pickups(data_dir).merge(
        scored_pdf, on="pickup_id", how="outer", validate="one_to_one"
    )


def test_classifier_scores_every_pickup_once(spark, data_dir):
    rows = classify_and_join_labels(spark, data_dir)
    assert (rows.label_use == rows.expected_use).all() and rows.score.between(
        0, 1
    ).all()


def test_classifier_beats_neighbor_count_baseline_on_held_out_labels(spark, larger_dir):
    held_out = classify_and_join_labels(spark, larger_dir).query("label_use == 'test'")
    is_bad = held_out.is_bad.to_numpy(bool)
    baseline_auc = brute_force.roc_auc(-held_out.neighbors.to_numpy(), is_bad)
    assert brute_force.roc_auc(held_out.score.to_numpy(), is_bad) > baseline_auc


def test_classifier_learns_from_three_labels_per_class(spark):
    inliers = [(i, 1, 1.0, 1.0) for i in range(20)]
    outliers = [(i, 2, float(i), 5.0) for i in range(20, 24)]
    pickups = make_df(
        spark,
        inliers + outliers,
        "pickup_id bigint, device_id bigint, x double, y double",
    )
    for outliers_are_bad in (True, False):
        review_rows = [
            (i, i, (i >= 20) == outliers_are_bad, datetime(2025, 3, 4))
            for i in range(17, 23)
        ]
        reviews = make_df(spark, review_rows, SCHEMAS["pickup_reviews"])
        scored_df = bad_positions.score_positions(
            pickups, reviews, 0.02, 10, datetime(2025, 3, 13)
        )
        scores = collect_by_key(scored_df.drop("label_use"))
        assert (
            (scores[23] > 0.5 > scores[0])
            if outliers_are_bad
            else (scores[23] < 0.5 < scores[0])
        )


def test_held_out_labels_do_not_leak_into_scores(spark, standard_dir):
    cutoff = datetime(2025, 3, 13)
    pickups = load_pickup_points(spark, standard_dir, "pickup_id", "device_id")
    reviews = read_table(spark, standard_dir, "pickup_reviews")
    flipped_reviews = reviews.withColumn(
        "is_bad", col("is_bad") == (col("reviewed_at") < timestamp_ntz_literal(cutoff))
    )
    original_scores, flipped_scores = (
        collect_by_key(
            bad_positions.score_positions(pickups, reviews_df, 0.02, 10, cutoff).drop(
                "label_use"
            )
        )
        for reviews_df in (reviews, flipped_reviews)
    )
    assert len(
        set(original_scores.values())
    ) > 100 and original_scores == pytest.approx(flipped_scores)
