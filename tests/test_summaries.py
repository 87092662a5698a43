"""Brute-force invariant checks for center selection and point thinning, which have multiple valid results."""

from collections import Counter

import numpy as np
import pytest

from outskirts.operators import centers, thinning
from outskirts.plans.summaries import cluster_inliers, write_thinned_points
from outskirts.queries import structure
from outskirts.queries.inputs import load_pickup_points
from tests.odd_tables import make_edge_case_positions
from tests.support import collect_by_key, make_points_df


def to_sorted_arrays(points_df):
    """Return the keys in ascending order, including duplicates, and their positions as NumPy arrays."""
    rows = sorted(points_df.collect())
    return np.array([row[0] for row in rows], np.int64), np.array(
        [row[1:] for row in rows], float
    ).reshape(-1, 2)


def squared_distances_to(position, other_positions):
    return np.square(other_positions - position).sum(axis=1)


def assert_valid_thinning(points_df, result, radius):
    keys, positions = to_sorted_arrays(points_df)
    retained_keys = sorted(key for key, (_, weight) in result.items() if weight)
    retained_positions = positions[np.searchsorted(keys, retained_keys)]
    weights = Counter(result[key][0] for key in keys)
    assert result.keys() == set(keys)
    assert all(
        (squared_distances_to(point, retained_positions) < radius * radius).sum() == 1
        for point in retained_positions
    )
    for key, position in zip(keys, positions):
        sq_distances = squared_distances_to(position, retained_positions)
        assert sq_distances.min() < radius * radius and result[key] == (
            retained_keys[sq_distances.argmin()],
            weights[key],
        )


def assert_valid_coverage(points_df, result, radius, min_neighbors, k):
    keys, positions = to_sorted_arrays(points_df)
    is_inlier = np.array(
        [
            (squared_distances_to(point, positions) < radius * radius).sum()
            > min_neighbors
            for point in positions
        ],
        bool,
    )
    center_keys = sorted({center for _, center, _ in result.values()} - {None})
    center_positions = positions[np.searchsorted(keys, center_keys)]
    assert result.keys() == set(keys) and set(center_keys) <= set(keys[is_inlier])
    assert len(center_keys) == min(k, len(set(map(tuple, positions[is_inlier]))))
    assert all(result[key] == (True, None, None) for key in keys[~is_inlier])
    max_distance = (
        1.5
        * min(
            np.sort(squared_distances_to(point, center_positions))[1]
            for point in center_positions
        )
        ** 0.5
        if len(center_keys) == k
        else 0
    )
    for key, position in zip(keys[is_inlier], positions[is_inlier]):
        sq_distances = squared_distances_to(position, center_positions)
        assert (
            result[key]
            == (False, center_keys[sq_distances.argmin()], np.sqrt(sq_distances.min()))
            and result[key][2] <= max_distance
        )


def test_thinned_pickups_are_separated_and_cover_all_points(spark, data_dir):
    assert_valid_thinning(
        load_pickup_points(spark, data_dir, "pickup_id"),
        collect_by_key(structure.point_thinning(spark, data_dir)),
        0.02,
    )


def test_thinning_is_valid_across_patch_boundaries_and_writes_retained_points(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(thinning, "PATCH_CELLS", 24)
    positions = [
        *make_edge_case_positions(1.0),
        *np.random.default_rng(0).uniform(-7, 7, (3000, 2)),
    ]
    points_df = make_points_df(spark, positions)
    result = collect_by_key(
        write_thinned_points(points_df, "point_id", 1.0, str(tmp_path))
    )
    assert_valid_thinning(points_df, result, 1.0)
    expected_retained = {
        key: (*positions[key], weight) for key, (_, weight) in result.items() if weight
    }
    assert collect_by_key(spark.read.parquet(f"{tmp_path}/kept")) == expected_retained


def test_centers_cover_inlier_pickups(spark, data_dir):
    result = collect_by_key(structure.coverage_centers(spark, data_dir))
    assert_valid_coverage(
        load_pickup_points(spark, data_dir, "pickup_id"), result, 0.02, 10, 50
    )


@pytest.mark.parametrize("k", [2, 7, 2000])
def test_centers_use_bounded_summary_for_tight_distant_clusters(
    spark, monkeypatch, tmp_path, k
):
    summary_sizes = []
    original_summarize = centers._summarize

    def spy_summarize(*args):
        summary_sizes.append(len(cells := original_summarize(*args)))
        return cells

    monkeypatch.setattr(centers, "_summarize", spy_summarize)
    positions = [
        *np.random.default_rng(0).normal(0, 1e-7, (200, 2)),
        *[(9e8, -9e8)] * 4,
        (5.0, 5.0),
    ]
    points_df = make_points_df(spark, positions)
    result = collect_by_key(
        cluster_inliers(points_df, "point_id", 1.0, 3, k, str(tmp_path))
    )
    assert_valid_coverage(points_df, result, 1.0, 3, k)
    assert max(summary_sizes) <= centers.CELLS_PER_CENTER * k
    expected_centers = {
        center: tuple(positions[center])
        for _, center, _ in result.values()
        if center is not None
    }
    assert collect_by_key(spark.read.parquet(f"{tmp_path}/centers")) == expected_centers
