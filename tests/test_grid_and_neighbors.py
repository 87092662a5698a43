"""Hand-computed examples and property-based tests for grid cells, neighbor counts and outliers."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from outskirts.functions.geometry import clique_cell_side
from outskirts.operators import grid, neighbors
from outskirts.operators.outlier_summaries import find_most_isolated
from outskirts.queries.exact import exact_outliers
from tests import brute_force
from tests.odd_tables import SAMPLE_POSITIONS
from tests.support import (
    collect_by_key,
    get_physical_plan,
    make_points_df,
    collect_multiset,
)

# Fifteen points as ((x, y), (cell_i, cell_j, n3, n7, neighbors)), computed for radius 1.
WORKED_EXAMPLE = [
    ((0.4, 0.9), (1, 2, 3, 7, 2)),
    ((0.5, 4.1), (1, 11, 1, 5, 0)),
    ((0.8, 0.91), (2, 2, 3, 7, 6)),
    ((0.81, 1.1), (2, 3, 3, 7, 6)),
    ((1.1, 5.0), (3, 14, 2, 3, 1)),
    ((1.11, 5.1), (3, 14, 2, 3, 1)),
    ((1.5, 1.1), (4, 3, 4, 7, 5)),
    ((1.52, 1.11), (4, 3, 4, 7, 5)),
    ((1.53, 1.12), (4, 3, 4, 7, 5)),
    ((1.54, 1.13), (4, 3, 4, 7, 5)),
    ((1.51, 3.2), (4, 9, 2, 3, 1)),
    ((1.52, 3.6), (4, 10, 2, 3, 1)),
    ((3.21, 4.6), (9, 13, 1, 3, 0)),
    ((4.11, 4.11), (11, 11, 2, 3, 1)),
    ((4.32, 4.3), (12, 12, 2, 3, 1)),
]


def test_cells_and_neighbor_counts_match_worked_example(spark):
    positions, expected = zip(*WORKED_EXAMPLE)
    points = make_points_df(spark, positions)
    cells = grid.cell_sizes(points, 1.0)
    counts_df = grid.assign_cells(
        neighbors.add_capped_neighbor_counts(points, 1.0, 15), 1.0
    )
    joined_df = counts_df.join(
        grid.add_neighborhood_totals(cells), ["cell_i", "cell_j"]
    )
    assert collect_by_key(
        joined_df.select("point_id", "cell_i", "cell_j", "n3", "n7", "neighbors")
    ) == dict(enumerate(expected))
    assert tuple(grid.compute_outlier_bounds(cells, 3).first()) == (15, 7, 4)


def test_cell_totals_and_classes(spark):
    cells = grid.cell_sizes(make_points_df(spark, SAMPLE_POSITIONS), 1.0)
    assert set(collect_multiset(grid.classify_cells(cells, 3))) == {
        (0, 0, 4, 4, 5, "inlier"),
        (2, 0, 1, 1, 6, "uncertain"),
        (5, 0, 1, 1, 2, "sure_outlier"),
        (-15, 14, 2, 2, 2, "sure_outlier"),
        (22, -23, 1, 1, 1, "sure_outlier"),
    }


@pytest.mark.parametrize(
    "m, sure, uncertain, exact",
    [(-1, 0, 0, 0), (0, 0, 0, 0), (1, 1, 2, 1), (3, 4, 1, 4), (6, 9, 0, 9)],
)
def test_outlier_totals_for_each_threshold(spark, m, sure, uncertain, exact):
    points = make_points_df(spark, SAMPLE_POSITIONS)
    assert tuple(
        grid.compute_outlier_bounds(grid.cell_sizes(points, 1.0), m).first()
    ) == (9, sure, uncertain)
    assert neighbors.outliers(points, 1.0, m).count() == exact


def test_rankings_break_ties_and_return_at_most_limit_rows(spark):
    points = make_points_df(spark, SAMPLE_POSITIONS)
    ranked_df = find_most_isolated(points, 1.0, 3, limit=5, ties=["point_id"])
    assert collect_by_key(ranked_df.select("place", "point_id", "n_outliers")) == {
        1: (8, 4),
        2: (5, 4),
        3: (6, 4),
        4: (7, 4),
    }
    cells = grid.cell_sizes(points, 1.0)
    assert collect_by_key(
        grid.find_smallest_cells(cells, 2).select("place", "cell_i")
    ) == {1: 2, 2: 5}
    assert grid.find_smallest_cells(cells, 0).isEmpty()


def test_neighbor_radius_is_exclusive(spark):
    points = make_points_df(spark, [(0, 0), (3, 4)])
    assert neighbors.outliers(points, 5.0, 1).count() == 2
    assert neighbors.outliers(points, math.nextafter(5.0, 6.0), 1).count() == 0


def test_duplicate_rows_count_as_neighbors_and_are_preserved(spark):
    points = make_points_df(spark, [(1, 1)] * 3 + [(9, 9)]).drop("point_id")
    assert collect_multiset(neighbors.outliers(points, 1.0, 3)) == Counter(
        {(1.0, 1.0, 2): 3, (9.0, 9.0, 0): 1}
    )


def test_preserves_extra_columns(spark):
    points = make_points_df(spark, [(1, 1)]).selectExpr(
        "x", "y", "'pier' AS place", "7 AS points"
    )
    assert list(collect_multiset(neighbors.outliers(points, 1.0, 3))) == [
        (1.0, 1.0, "pier", 7, 0)
    ]


@pytest.mark.parametrize(
    "rule, expected",
    [("signed", [-3, -2, -1, 0, 0, 0, 1]), ("truncate", [-2, -1, 0, 0, 0, 0, 1])],
)
def test_both_cell_rules_differ_from_floor(spark, rule, expected):
    points = make_points_df(
        spark, [(x, 0) for x in (-2.0, -1.0, -0.5, -0.0, 0.0, 0.5, 1.0)]
    )
    assigned_df = grid.assign_cells(points, 2 * math.sqrt(2), rule)
    assert collect_by_key(assigned_df.select("point_id", "cell_i")) == dict(
        enumerate(expected)
    )


@pytest.mark.parametrize("rule, uncertain", [("signed", 2), ("truncate", 0)])
def test_truncate_rule_can_miss_outliers(spark, rule, uncertain):
    cells = grid.cell_sizes(
        make_points_df(spark, [(-0.35, -0.35), (0.7, 0.7)]), 1.0, rule
    )
    assert grid.compute_outlier_bounds(cells, 1).first().uncertain_points == uncertain


@pytest.mark.parametrize("radius", [0, -1.0, math.nan, math.inf, "1", None])
@pytest.mark.parametrize("operator", [grid.suspect_points, neighbors.outliers])
def test_rejects_invalid_radius(spark, operator, radius):
    with pytest.raises(ValueError, match="radius"):
        operator(make_points_df(spark, SAMPLE_POSITIONS), radius, 3)


def test_rejects_unknown_cell_rule(spark):
    with pytest.raises(ValueError, match="rule"):
        grid.cell_sizes(make_points_df(spark, SAMPLE_POSITIONS), 1.0, "floor")


@given(st.floats(1e-9, 1e9))
def test_clique_cell_diagonal_is_shorter_than_radius(radius):
    assert radius / 3 < clique_cell_side(radius) < radius / math.sqrt(2)


@pytest.mark.parametrize("radius", [3e-7, 1e-6, 1e-4])
def test_neighbor_counts_are_exact_near_double_precision_limit(spark, radius):
    positions = 9.9e8 + np.random.default_rng(0).uniform(0, 12 * radius, (300, 2))
    counts_df = neighbors.add_capped_neighbor_counts(
        make_points_df(spark, positions), radius, 4
    )
    expected = np.minimum(brute_force.neighbor_counts(positions, radius), 4)
    assert collect_by_key(counts_df.select("point_id", "neighbors")) == dict(
        enumerate(expected)
    )


coordinate_strategy = st.integers(-25, 25).map(lambda n: n / 10)
point_set_strategy = st.lists(
    st.tuples(coordinate_strategy, coordinate_strategy), min_size=20, max_size=80
)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(point_set_strategy, st.sampled_from([0.3, 0.5, 1.0]), st.integers(1, 6))
def test_exact_outliers_match_brute_force_and_lie_within_grid_bounds(
    session, positions, radius, m
):
    points = make_points_df(session, positions)
    counts = brute_force.neighbor_counts(np.array(positions), radius)
    outliers = collect_by_key(
        neighbors.outliers(points, radius, m).select("point_id", "neighbors")
    )
    assert outliers == {i: count for i, count in enumerate(counts) if count < m}
    candidates = collect_by_key(
        grid.suspect_points(points, radius, m).select("point_id", "cell_class")
    )
    assert (
        {i for i, cell_class in candidates.items() if cell_class == "sure_outlier"}
        <= set(outliers)
        <= set(candidates)
    )


def test_hot_cell_avoids_all_pairs_comparison(spark):
    jitter = when(col("id") % 2 == 0, col("id") * 1e-9).otherwise(0.0)
    hot_cell_df = spark.range(100, 400_100).select("id", jitter, lit(0.0))
    points = make_points_df(spark, [(0.99, 0), (1.5, 0), (50, 50)]).union(hot_cell_df)
    assert collect_by_key(
        neighbors.outliers(points, 1.0, 3).select("point_id", "neighbors")
    ) == {1: 1, 2: 0}


@pytest.mark.parametrize("by", [(), ("group",)], ids=["one set", "by group"])
@pytest.mark.parametrize("hot", [70, -71], ids=["positive", "negative"])
def test_key_collisions_with_hot_cell_preserve_neighbor_counts(spark, hot, by):
    # These cells, offset along x, +y and -y, have the same 64-bit key as cell (hot, hot).
    colliding_cells = [
        (hot + 2**32, hot),
        (hot ^ 1, hot ^ 2**32),
        (~hot, hot ^ -(2**32)),
    ]
    side, sizes = clique_cell_side(0.02), [4, 4, 1]
    far_positions = [
        ((i + 0.5) * side, (j + 0.5) * side)
        for (i, j), size in zip(colliding_cells, sizes)
        for _ in range(size)
    ]
    center = lit((hot + 0.5) * side)
    hot_cell_df = spark.range(100, 60_100).select(
        "id", center + col("id") * 1e-9, center
    )
    points = (
        make_points_df(spark, far_positions)
        .union(hot_cell_df)
        .withColumn("group", lit("a"))
    )
    expected = dict(enumerate(size - 1 for size in sizes for _ in range(size)))
    assert (
        collect_by_key(
            neighbors.outliers(points, 0.02, 10, by).select("point_id", "neighbors")
        )
        == expected
    )
    capped_df = neighbors.add_capped_neighbor_counts(points, 0.02, 11, by).select(
        "point_id", "neighbors"
    )
    assert collect_by_key(capped_df) == expected | dict.fromkeys(range(100, 60_100), 11)


def test_exact_outliers_plan_is_jvm_only_with_pushdown_and_column_pruning(
    spark, standard_dir
):
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_physical_plan(exact_outliers(no_broadcast_spark, standard_dir))
    assert "Python" not in plan and "Arrow" not in plan and "Broadcast" not in plan
    assert "PushedFilters: [IsNotNull(x)" in plan and "fleet" not in plan
    # Both join sides are reduced before their first shuffle: a row limit per cell, and partial aggregation by position.
    assert re.search(r"WindowGroupLimit .* 11, Partial", plan)
    assert re.search(
        r"HashAggregate\(keys=\[[^\]]*x#[^\]]*y#[^\]]*\], functions=\[partial_count",
        plan,
    )
