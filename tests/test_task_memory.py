"""Tests that memory usage per task and per Python worker does not grow with table size."""

import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from outskirts.functions import arrays
from outskirts.operators import estimates, nearest, sweeps, tile_joins, tiles, vectors
from outskirts.plans import run_queue
from tests import brute_force
from tests.support import get_physical_plan, collect_multiset, make_vectors_df


def test_tiles_are_sent_to_python_workers_in_small_batches(spark):
    points_df = (
        spark.newSession()
        .range(400_000)
        .selectExpr("id", "array(double(id % 700), id / 700) AS coords")
    )
    batch_sizes_df = (
        tiles.build_tile_index(points_df, 2)
        .tiles.coalesce(1)
        .mapInArrow(
            lambda batches: (
                pa.record_batch({"size": [batch.nbytes]}) for batch in batches
            ),
            "size bigint",
        )
    )
    assert batch_sizes_df.groupBy().max().first()[0] < 3 << 20


def route_to_all_boxes(search, dims, probe_value):
    """Route a full pack to 2,048 boxes, none of which can be pruned. Return probe counts per box and peak bytes."""
    ids = np.arange(1024)
    coords = np.random.default_rng(0).random((dims, 1024))
    pack = tile_joins.Pack(ids, ids, coords, np.full(1024, probe_value))
    boxes = tiles.Boxes(
        np.arange(2048),
        np.full((dims, 2048), -9.0),
        np.full((dims, 2048), 9.0),
        np.full(2048, 256),
    )
    tracemalloc.start()
    probe_counts = [
        len(routed_pack.ids)
        for tile, routed_pack in tile_joins._route_pack(search, pack, boxes)
        if tile >= 0
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    return probe_counts, peak_bytes


def test_knn_distance_search_bounds_memory_with_many_boxes():
    probe_counts, peak_bytes = route_to_all_boxes(
        tile_joins._KnnSearch(11, np.less, 1.0), 2, np.inf
    )
    assert probe_counts == [1024] * 2048 and peak_bytes < 16 << 20


def make_points_from_large_table(spark):
    """Return a small subset of points from a 40 MiB table, in a session with 200 shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    return (
        session.range(5 << 20)
        .filter("id % 1000 = 0")
        .selectExpr("id / 50 AS x", "0D AS y")
    )


def test_sweep_aggregation_partitions_scale_with_table_size(spark):
    bounds_df = sweeps.sweep_bounds(
        make_points_from_large_table(spark), [1.0, 2.0], [3]
    )
    assert re.search(
        r"share#\d+, 40\), REPARTITION_BY_NUM", get_physical_plan(bounds_df)
    )
    assert collect_multiset(bounds_df) == {
        (radius, 3, 5243, 5243, 0): 1 for radius in (1.0, 2.0)
    }


def test_knn_search_with_ties_bounds_memory_with_many_boxes():
    probe_counts, peak_bytes = route_to_all_boxes(
        tile_joins._KnnSearch(11, np.less_equal, 1.0), 2, np.inf
    )
    assert probe_counts == [1024] * 2048 and peak_bytes < 16 << 20


def test_capped_count_in_eight_dimensions_bounds_memory_with_many_boxes():
    probe_counts, peak_bytes = route_to_all_boxes(
        tile_joins._RadiusCountSearch(4), 8, 1.0
    )
    assert probe_counts == [1024] * 2048 and peak_bytes < 16 << 20


def test_uncapped_counts_are_exact_when_packs_are_processed_in_chunks(
    spark, tiny_tiles, monkeypatch
):
    monkeypatch.setattr(tile_joins, "_BOX_PAIRS_AT_ONCE", 5)
    points = np.random.default_rng(0).normal(0, 2, (150, 2)).round(1)
    neighbor_counts, frequencies = np.unique(
        brute_force.neighbor_counts(points, 1.0), return_counts=True
    )
    distribution_df = vectors.neighbor_count_distribution(
        make_vectors_df(spark, points), 2, 1.0
    )
    assert collect_multiset(distribution_df) == dict.fromkeys(
        zip(neighbor_counts, frequencies, frequencies.cumsum()), 1
    )


def test_large_skewed_file_is_range_partitioned_and_hot_key_is_split(
    spark, monkeypatch
):
    captured_dfs = []
    original_cell_sizes = run_queue.cell_sizes

    def spy_cell_sizes(points_df, *args, **kwargs):
        captured_dfs.append(points_df.selectExpr("spark_partition_id() AS task", "x"))
        return original_cell_sizes(points_df, *args, **kwargs)

    monkeypatch.setattr(run_queue, "cell_sizes", spy_cell_sizes)
    monkeypatch.setattr("outskirts.operators.frames.SOURCE_BYTES_PER_PARTITION", 1)
    lines_df = spark.range(0, 8000, 1, 1).selectExpr(
        "1L AS file_id", "concat(id % 2 * (id % 100), ',0') AS raw_line"
    )
    requests_df = spark.range(1).selectExpr(
        "id AS request_id", "1L AS file_id", "'0.1' AS arg_d", "'80' AS arg_m"
    )
    assert collect_multiset(run_queue.process_requests(requests_df, lines_df)) == {
        (0, "ok", 8000, 4000, 0): 1
    }
    assert (
        captured_dfs[0].groupBy("task").count().groupBy().max("count").first()[0] < 2000
    )
    assert captured_dfs[0].distinct().count() < 51 + 8


def test_neighbor_estimate_aggregation_partitions_scale_with_table_size(spark):
    estimates_df = estimates.estimate_neighbors(
        make_points_from_large_table(spark), 30.0
    )
    assert re.search(
        r"share#\d+, 40\), REPARTITION_BY_NUM", get_physical_plan(estimates_df)
    )
    assert collect_multiset(estimates_df.select("neighbors")) == {(1,): 2, (2,): 5241}


def max_python_operators_per_task(df):
    """Return the maximum number of MapInArrow operators between exchanges. Each runs in its own Python process."""
    return max(
        stage.count("MapInArrow") for stage in get_physical_plan(df).split("Exchange")
    )


def test_local_outlier_factors_compute_bounds_and_pack_points_in_one_worker(
    spark, monkeypatch
):
    operator_counts = []
    original_materialize = nearest.materialize

    def spy_materialize(df):
        operator_counts.append(max_python_operators_per_task(df))
        return original_materialize(df)

    monkeypatch.setattr(nearest, "materialize", spy_materialize)
    factors_df = nearest.local_outlier_factors(
        make_vectors_df(spark, [(0, 0), (1, 0), (5, 0)]), 2, 1
    )
    assert dict(factors_df.collect()) == pytest.approx({0: 1, 1: 1, 2: 4})
    assert max(operator_counts) == 2


def test_rebatch_does_not_retain_parent_buffers_of_pending_slices():
    sliced_batches = (
        pa.record_batch({"id": np.full(8192, tile)[:1]}) for tile in range(2000)
    )
    tracemalloc.start()
    merged_batches = list(arrays.rebatch(sliced_batches, 1500))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [batch["id"].to_pylist() for batch in merged_batches] == [
        list(range(1500)),
        list(range(1500, 2000)),
    ]
    assert peak_bytes < 8 << 20


def test_python_workers_per_task_do_not_grow_with_index_depth(spark, tiny_tiles):
    points_df = spark.range(300).selectExpr("id", "array(id * 0.75D, 0D) AS coords")
    index = tiles.build_tile_index(points_df, 2)
    counts_df = tile_joins.count_within_radius(index, tiles.explode_tiles(index), 1.0)
    assert (
        len(index.upper_levels) >= 2 and max_python_operators_per_task(counts_df) <= 2
    )
    assert collect_multiset(counts_df.select("found")) == {(2,): 2, (3,): 298}


@pytest.mark.parametrize("crowd", [0, 100], ids=["no hot cell", "a hot cell"])
def test_neighbor_estimate_join_partitions_scale_with_table_size(
    spark, tiny_slices, crowd
):
    points_df = make_points_from_large_table(spark)
    points_df.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    points_df = points_df.union(
        points_df.sparkSession.range(crowd).selectExpr("-99D AS x", "0D AS y")
    )
    rows = (
        estimates.estimate_neighbors(points_df, 30.0)
        .selectExpr("neighbors", "spark_partition_id()")
        .collect()
    )
    neighbor_histogram, partition_sizes = map(Counter, zip(*rows))
    assert neighbor_histogram == Counter({1: 2, 2: 5241, 99: crowd})
    assert len(partition_sizes) >= 40 and max(partition_sizes.values()) < 300
