"""Check tile-based neighbor searches against brute force, covering tiny inputs, ties, dense clusters and extreme outliers."""

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, size, spark_partition_id

from outskirts.functions import arrays as kernels
from outskirts.operators import nearest, shells, tile_joins, tiles, vectors
from outskirts.operators.frames import repeat_rows
from tests import brute_force
from tests.odd_tables import make_edge_case_positions
from tests.support import collect_by_key, collect_multiset, make_vectors_df

EDGE_CASE_POSITIONS = np.array(make_edge_case_positions(0.1))
values = st.one_of(st.floats(-1e9, 1e9), st.integers(-3, 3).map(lambda n: n / 10))


@settings(deadline=None)
@example(np.random.default_rng(0).random((16, 12)) * 1e-157)
@given(arrays(float, (16, 12), elements=values))
def test_distance_kernels_and_box_bounds_agree_with_brute_force(coords):
    exact = brute_force.squared_distances(coords.T, coords.T)
    assert (kernels.squared_distances(coords, coords) == exact).all()
    assert (kernels.squared_distance_upper_bounds(coords) >= exact).all()
    assert (
        kernels.count_below(coords, coords, exact[:, 0])
        == (exact < exact[:, :1]).sum(axis=1)
    ).all()
    bounding_box = coords[:, :5].min(axis=1, keepdims=True), coords[:, :5].max(
        axis=1, keepdims=True
    )
    lower_bounds, upper_bounds = kernels.box_distance_bounds(
        coords, coords, *bounding_box
    )
    assert (lower_bounds <= exact[:, :5]).all() and (exact[:, :5] <= upper_bounds).all()


def test_tile_index_contains_each_point_once_and_limits_tile_size(spark, tiny_tiles):
    index = tiles.build_tile_index(make_vectors_df(spark, EDGE_CASE_POSITIONS), 2)
    assert collect_multiset(index.tiles.select(explode("member_ids"))) == {
        (i,): 1 for i in range(len(EDGE_CASE_POSITIONS))
    }
    rows = repeat_rows(tiles.explode_tiles(index), "copies").collect()
    assert all(row.coords == EDGE_CASE_POSITIONS[row.id].tolist() for row in rows)
    assert sorted(row.coords for row in rows) == sorted(EDGE_CASE_POSITIONS.tolist())
    assert index.tiles.agg(F.max("size")).first()[0] <= tiles.TILE_POINTS
    assert len(index.upper_levels) >= 2 and len(index.top.tiles) <= tiles.MAX_TOP_BOXES
    assert index.top.sizes.sum() == len(EDGE_CASE_POSITIONS)


def test_too_few_points_return_nulls_or_empty_results(spark):
    points = make_vectors_df(spark, [(0, 0), (3, 4), (3, 4)])
    assert collect_by_key(
        nearest.compute_knn_distances(points, 2, first=1, third=3)
    ) == {0: (5, None), 1: (0, None), 2: (0, None)}
    assert nearest.find_top_knn_outliers(points, 2, rank=3, limit=5).isEmpty()
    assert nearest.local_outlier_factors(points, 2, k=3).isEmpty()
    assert tuple(nearest.find_min_radius(points, 2, 3, Fraction(1, 50)).first()) == (
        1.0,
        False,
        3,
        3,
    )
    assert collect_by_key(
        nearest.find_nearest_point(points, points.limit(0), 2)
    ) == dict.fromkeys(range(3), (None, None))


def test_duplicates_get_consecutive_ranks_and_ties_break_by_lowest_id(spark):
    points = make_vectors_df(spark, [(0, 0)] * 30 + [(6, 8)])
    ranked_df = nearest.find_top_knn_outliers(
        points.union(points.filter("id = 30")), 2, rank=2, limit=4
    )
    assert collect_by_key(ranked_df) == {
        1: (30, 10.0),
        2: (30, 10.0),
        3: (0, 0.0),
        4: (1, 0.0),
    }


@pytest.mark.parametrize("share", [Fraction(0), Fraction(1, 20), Fraction(1, 2)])
def test_min_radius_matches_exhaustive_search(spark, tiny_tiles, share):
    scores = np.sort(
        brute_force.squared_distances(EDGE_CASE_POSITIONS, EDGE_CASE_POSITIONS), axis=1
    )[:, 4]
    outlier_counts = {
        k / 1000: (scores >= (k / 1000) * (k / 1000)).sum() for k in range(1, 1001)
    }
    feasible_radii = [
        radius
        for radius, count in outlier_counts.items()
        if count <= share * len(EDGE_CASE_POSITIONS)
    ]
    radius = min(feasible_radii, default=1.0)
    result = nearest.find_min_radius(
        make_vectors_df(spark, EDGE_CASE_POSITIONS), 2, 4, share
    )
    assert list(collect_multiset(result)) == [
        (radius, bool(feasible_radii), len(EDGE_CASE_POSITIONS), outlier_counts[radius])
    ]


def test_knn_distances_stay_within_approximation_factor(spark, tiny_tiles):
    points = np.random.default_rng(1).standard_t(2, (600, 8)).round(1)
    points[:200] = points[0]
    actual = collect_by_key(
        nearest.compute_knn_distances(
            make_vectors_df(spark, points), 8, stretch=1.25, third=3
        )
    )
    actual, exact = np.array(
        [actual[i] for i in range(600)]
    ), brute_force.kth_neighbor_distances(points, 3)
    assert (exact <= actual).all() and (actual <= 1.25 * exact).all()


def test_high_dimensional_prefilter_keeps_counts_exact(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_POINTS", 8)
    monkeypatch.setattr(vectors, "HIGH_DIMS_TILE_POINTS", 4)
    monkeypatch.setattr(shells, "BLOCK_VALUES", 32 * 200)
    monkeypatch.setattr(shells, "TILE_VECTORS", 16)
    points = np.random.default_rng(2).integers(0, 2, (700, 32)).astype(float)
    expected = np.minimum(brute_force.neighbor_counts(points, 3.0), 4)
    assert len(set(expected)) == 5
    assert collect_by_key(
        vectors.count_vector_neighbors(make_vectors_df(spark, points), 32, 3.0, 4)
    ) == dict(enumerate(expected))


def test_neighbor_counts_for_dense_probes_at_radius_boundary_of_dense_cluster(spark):
    offset = col("id") * 1e-7
    reference_points = spark.range(100_000).select(
        "id", array(-offset, lit(0.0)).alias("coords")
    )
    probes = spark.range(100_000).select(
        "id", array(0.99500005 + offset, lit(0.0)).alias("coords")
    )
    counts = vectors.count_known_neighbors(probes, reference_points, 2, 1.0, cap=3)
    assert collect_by_key(counts.groupBy("neighbors").count()) == {
        3: 49_998,
        2: 1,
        1: 1,
        0: 50_000,
    }


def make_vectors_with_large_norms():
    """Return unit vectors with the first 40 scaled up and the next four placed close together across a shell boundary."""
    points = np.random.default_rng(3).normal(size=(4000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[:40] *= np.geomspace(2.3, 1e30, 40)[:, None]
    points[40:44] = points[40] * np.array([[11.99], [12.01], [13.2], [14.5]])
    return points


def test_large_norm_vectors_match_brute_force(spark):
    points = make_vectors_with_large_norms()[:1200]
    expected = np.minimum(brute_force.neighbor_counts(points, 1.2), 4)
    assert expected[38:44].tolist() == [0, 0, 1, 2, 1, 0]
    assert collect_by_key(
        vectors.count_vector_neighbors(make_vectors_df(spark, points), 64, 1.2, 4)
    ) == dict(enumerate(expected))


def test_large_norm_vectors_scan_only_their_own_tile():
    coords = make_vectors_with_large_norms().T
    visited = [
        mask.any()
        for _, mask in shells.iter_candidate_tiles(coords[:, :44], coords, 1.2)
    ]
    assert len(visited) == 8 and sum(visited) == 1


def test_space_filling_curve_uses_widest_axes(spark):
    points = np.random.default_rng(0).normal(size=(200, 7)) * [
        0,
        0.01,
        0.01,
        1,
        30,
        3,
        10,
    ]
    assert tiles.select_widest_axes(make_vectors_df(spark, points), 7) == [4, 6, 5, 3]


def test_skewed_probes_in_sparse_region_are_distributed_across_tasks(
    spark, monkeypatch
):
    no_broadcast_spark = spark.newSession()
    captured_joins = []
    original_join = tile_joins.salted_join
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    no_broadcast_spark.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )

    def spy_join(*args, **kwargs):
        captured_joins.append(original_join(*args, **kwargs))
        return captured_joins[-1]

    monkeypatch.setattr(tile_joins, "salted_join", spy_join)
    probes = no_broadcast_spark.range(300_000).select(
        "id", array(lit(0.1), lit(0.0)).alias("coords")
    )
    reference_points = make_vectors_df(
        no_broadcast_spark, [(3 * i, 0) for i in range(80)]
    )
    counts = vectors.count_known_neighbors(probes, reference_points, 2, 1.0, cap=5)
    assert collect_by_key(counts.groupBy("neighbors").count()) == {1: 300_000}
    tile_probes_df = captured_joins[-1].select(
        spark_partition_id().alias("task"), "tile", size("ids").alias("n")
    )
    probes_per_task = collect_by_key(
        tile_probes_df.filter("tile >= 0").groupBy("task").sum("n")
    ).values()
    assert sum(probes_per_task) >= 300_000 and max(probes_per_task) < 0.4 * sum(
        probes_per_task
    )
