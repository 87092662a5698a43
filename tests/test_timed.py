"""Tests for spatiotemporal outlier detection: input scans and edge-case rows."""

from datetime import datetime, timedelta

from outskirts.operators import blocks
from outskirts.queries import exact_sql
from outskirts.queries.exact import spacetime_outliers
from tests.support import (
    assert_tables_equal,
    get_physical_plan,
    collect_multiset,
    run_sql,
    write_tables,
)

NOON = datetime(2025, 3, 9, 12)


def make_pickup(pickup_id, x, day_offset):
    return (
        pickup_id,
        1,
        "north",
        x,
        0.0,
        None if day_offset is None else NOON + timedelta(days=day_offset),
        NOON,
    )


def test_hot_key_detection_reuses_materialized_sample_and_labeling_scans_once(
    spark, standard_dir, monkeypatch
):
    sample_files = []
    original_largest_groups = blocks.largest_groups

    def spy_largest_groups(sample_df, key):
        sample_files.append(tuple(sample_df.inputFiles()))
        return original_largest_groups(sample_df, key)

    monkeypatch.setattr(blocks, "largest_groups", spy_largest_groups)
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(spacetime_outliers(session, standard_dir))
    assert sample_files == [sample_files[0]] * 3 and not any(
        "pickups.parquet" in file for file in sample_files[0]
    )
    assert plan.count("pickups.parquet") == 1


def test_distinguishes_temporal_outliers_from_spatial_outliers(
    spark, tmp_path, tiny_slices
):
    daily_pickups = [make_pickup(100 + day, day * 1e-5, day) for day in range(30)]
    cluster_with_late_pickup = [
        make_pickup(1, 5.015, 3),
        *(make_pickup(200 + i, 5.0, 0) for i in range(40)),
    ]
    isolated_pickups = [
        *[make_pickup(2, 9.0, 0)] * 2,
        make_pickup(3, 9.01, 5),
        make_pickup(4, 9.0, None),
        make_pickup(5, None, 0),
    ]
    input_dir = write_tables(
        tmp_path,
        {"pickups": [*daily_pickups, *cluster_with_late_pickup, *isolated_pickups]},
    )
    result_df = spacetime_outliers(spark, input_dir)
    assert_tables_equal(result_df, run_sql(input_dir, exact_sql.SPACETIME_OUTLIERS))
    assert collect_multiset(result_df.filter("pickup_id < 100")) == {
        (1, 0, False): 1,
        (2, 1, True): 2,
        (3, 0, True): 1,
    }


def test_detects_outlier_with_duplicate_id_at_different_positions(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, {"pickups": [make_pickup(1, 0.001, 0), make_pickup(1, 0.002, 0)]}
    )
    assert collect_multiset(spacetime_outliers(spark, input_dir)).keys() == {
        (1, 1, True)
    }
