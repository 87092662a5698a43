"""Check that each estimate is within its error bound of the exact result."""

import pytest
from pyspark.sql.functions import col, struct, when

from outskirts.operators import estimates, vocabulary
from outskirts.queries import exact_sql, grid, grid_sql, words, words_sql
from outskirts.queries.common_sql import PICKUPS, with_neighbors
from outskirts.queries.inputs import load_pickup_points
from tests.support import collect_by_key, get_physical_plan, run_sql


def fetch_sql_rows(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def approx_count(expected):
    return pytest.approx(expected, rel=0.05, abs=2)


def exact_count_and_outlier_fraction(data_dir):
    return fetch_sql_rows(
        data_dir,
        f"SELECT count(*), avg((neighbors < 10)::INT) FROM {exact_sql.PICKUPS_WITH_NEIGHBORS}",
    )[0]


def test_approx_occupied_cells_within_tolerance(spark, data_dir):
    ((n_points,),) = fetch_sql_rows(data_dir, grid_sql.POINT_COUNT)
    exact_counts = fetch_sql_rows(
        data_dir, f"SELECT DISTINCT d, n_cells FROM ({grid_sql.APPROX_PARAMETER_SWEEP})"
    )
    assert collect_by_key(grid.approx_occupied_cells(spark, data_dir)) == {
        d: (n_points, approx_count(n)) for d, n in exact_counts
    }


def test_approx_neighbor_counts_are_bounded_by_counts_at_smaller_and_larger_radii(
    spark, data_dir
):
    lower_bounds, upper_bounds = (
        dict(
            fetch_sql_rows(
                data_dir,
                f"SELECT pickup_id, neighbors FROM {with_neighbors(PICKUPS, radius)}",
            )
        )
        for radius in ("0.015", "0.025")
    )
    estimated = collect_by_key(grid.approx_neighbor_counts(spark, data_dir))
    assert estimated.keys() == lower_bounds.keys()
    assert all(
        lower_bounds[key] <= count <= upper_bounds[key]
        for key, count in estimated.items()
    )


def test_outlier_share_within_tolerance(spark, data_dir):
    n_points, exact_share = exact_count_and_outlier_fraction(data_dir)
    assert collect_by_key(grid.estimated_outlier_share(spark, data_dir)) == {
        n_points: pytest.approx(exact_share, abs=0.005)
    }


def test_outlier_share_within_tolerance_when_subsampled(spark, larger_dir):
    _, exact_share = exact_count_and_outlier_fraction(larger_dir)
    estimate = estimates.estimate_outlier_share(
        load_pickup_points(spark, larger_dir), 0.02, 10, tolerance=0.05
    ).first()
    assert 0 < abs(estimate.outlier_share - exact_share) < 0.005


def test_outlier_share_does_not_shuffle_source_table(spark, standard_dir):
    plan = get_physical_plan(grid.estimated_outlier_share(spark, standard_dir))
    plan_parts = plan[plan.index("BroadcastHashJoin") :].partition("FileScan")
    assert (
        "Exchange" not in plan_parts[0] and "pickups" in plan_parts[2].splitlines()[0]
    )


def test_approx_vocabulary_sizes_within_tolerance(spark, data_dir):
    source_counts = fetch_sql_rows(
        data_dir,
        f"SELECT source, n_tokens, n_words FROM ({words_sql.VOCABULARY_BY_SOURCE})",
    )
    ((n_words,),) = fetch_sql_rows(data_dir, words_sql.DISTINCT_WORDS)
    expected = {
        (False, source): (n_tokens, approx_count(n))
        for source, n_tokens, n in source_counts
    }
    expected[True, None] = sum(
        n_tokens for _, n_tokens, _ in source_counts
    ), approx_count(n_words)
    result = words.approx_vocabulary(spark, data_dir)
    assert (
        collect_by_key(
            result.select(struct("is_total", "source"), "n_tokens", "n_words")
        )
        == expected
    )


def test_frequent_words_within_error_bound(spark, data_dir):
    exact_counts = dict(fetch_sql_rows(data_dir, words_sql.WORD_COUNT))
    n_tokens = sum(exact_counts.values())
    frequent_words = collect_by_key(words.frequent_words(spark, data_dir))
    assert {
        word for word, n in exact_counts.items() if 1000 * n >= n_tokens
    } <= frequent_words.keys()
    for word, counts in frequent_words.items():
        assert exact_counts[word] >= 0.0008 * n_tokens
        assert counts == (
            pytest.approx(exact_counts[word], abs=0.0002 * n_tokens),
            n_tokens,
        )


def test_frequent_words_when_sketch_overflows(spark):
    row_id = col("id")
    text = (
        when(row_id % 100 == 0, "")
        .when(row_id % 130 == 1, "rarer")
        .otherwise(row_id.cast("string"))
    )
    documents = spark.range(0, 200_000, 1, 5).select(text.alias("text"))
    frequent_words = collect_by_key(
        vocabulary.find_frequent_words(documents, share=0.01, error=0.002)
    )
    assert frequent_words.keys() == {""} and 2000 <= frequent_words[""][0] <= 2400
