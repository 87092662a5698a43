"""Tests for exact outlier counts over multiple radii and thresholds in a single search."""

import math

import numpy as np
import pytest

from outskirts.operators import sweeps, tile_joins
from outskirts.operators.points import filter_valid_points
from tests import brute_force
from tests.support import make_df, make_points_df, collect_multiset


def expected_totals(positions, radii, thresholds):
    counts = {
        radius: brute_force.neighbor_counts(np.array(positions), radius)
        for radius in radii
    }
    return {
        (radius, threshold, (counts[radius] < threshold).sum()): 1
        for radius in radii
        for threshold in thresholds
    }


def test_each_point_is_probed_once_for_all_radii(spark, monkeypatch):
    probe_counts = []
    original_set_out = tile_joins._set_out

    def spy_set_out(search, index, probes_df):
        probe_counts.append(probes_df.count())
        return original_set_out(search, index, probes_df)

    monkeypatch.setattr(tile_joins, "_set_out", spy_set_out)
    positions = [(i, 0) for i in range(300)]
    radii = [0.5, 1.5, 2.5, 3.5]
    totals_df = sweeps.sweep_outliers(make_points_df(spark, positions), radii, [3, 10])
    assert collect_multiset(totals_df) == expected_totals(
        positions, radii, [3, 10]
    ) and probe_counts == [300]


@pytest.mark.parametrize("thresholds", [[-1, 0, 1, 3], [2, 7]])
def test_totals_are_exact_near_dense_clusters_and_at_radius_boundary(
    spark, tiny_tiles, monkeypatch, thresholds
):
    monkeypatch.setattr(tile_joins, "_BOX_PAIRS_AT_ONCE", 20)
    rng = np.random.default_rng(0)
    sparse_points = rng.normal(0, 4, (300, 2)).round(1)
    dense_cluster = rng.normal(3, 0.05, (100, 2))
    positions = [
        *sparse_points,
        *dense_cluster,
        *[(-2.0, 1.0)] * 100,
        (40, 40),
        (43, 44),
    ]
    radii = [5, 0.1, 0.5, 1.0, 0.5, 2.0]
    totals_df = sweeps.sweep_outliers(
        make_points_df(spark, positions), radii, thresholds
    )
    assert collect_multiset(totals_df) == expected_totals(positions, radii, thresholds)


@pytest.mark.parametrize(
    "positions, totals", [([], (0, 0)), ([(1.0, 1.0), (1.0, 1.0), (2.5, 1.0)], (3, 0))]
)
def test_ignores_invalid_positions_and_counts_duplicates(spark, positions, totals):
    points_df = make_df(
        spark,
        [(None, 1.0), (1.0, math.nan), (1e9, 1.0), *positions],
        "x double, y double",
    )
    totals_df = sweeps.sweep_outliers(filter_valid_points(points_df), [1.0, 2.0], [2])
    assert collect_multiset(totals_df) == {
        (1.0, 2, totals[0]): 1,
        (2.0, 2, totals[1]): 1,
    }
