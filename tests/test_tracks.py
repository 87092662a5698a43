"""Tests for track spike repair with hand-computed results, and for tracks that span multiple partitions."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, least, lit

from outskirts.operators.tracks import with_lag_and_lead
from outskirts.plans.cleaning import REPAIR_TABLES, repair_tracks
from outskirts.sources.runs import find_latest_complete_run
from tests.support import collect_by_key, make_df

TRACK_SCHEMA = "id bigint, sender bigint, time timestamp_ntz, x double, y double"


def timestamp_at(minute_offset):
    return datetime(2025, 3, 9, 1, 59) + timedelta(minutes=minute_offset)


@pytest.fixture
def many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("n_rows", [9, 500])
def test_lag_and_lead_cross_range_partition_boundaries(spark, many_ranges, n_rows):
    tracks_df = spark.range(n_rows).withColumn("track", least("id", lit(2)))
    lag_lead_by_id = collect_by_key(
        with_lag_and_lead(tracks_df, "track", ["id"], col("id")).drop("track")
    )
    assert lag_lead_by_id == {
        i: (i - 1 if i > 2 else None, i + 1 if 2 <= i < n_rows - 1 else None)
        for i in range(n_rows)
    }


def test_interpolates_spikes_and_quarantines_invalid_rows(spark, many_ranges, tmp_path):
    distinct_time_rows = [
        (1, 1, timestamp_at(0), 0.0, 0.0),
        (2, 1, timestamp_at(1), 9.0, 9.0),
        (3, 1, timestamp_at(4), 0.5, 0.0),
        (4, 1, timestamp_at(5), 70.0, 0.0),
    ]
    same_time_rows = [
        (5, 2, timestamp_at(0), 0.0, 0.0),
        (6, 2, timestamp_at(0), 0.0, -1.0),
        (7, 2, timestamp_at(0), 0.0, 0.5),
    ]
    distant_endpoint_rows = [
        (8, 3, timestamp_at(0), 0.0, 0.0),
        (9, 3, timestamp_at(1), 9.0, 9.0),
        (10, 3, timestamp_at(2), 1.0, 0.0),
    ]
    invalid_rows = [
        (11, None, timestamp_at(0), 0.0, 0.0),
        (12, 1, None, 0.0, 0.0),
        (13, 1, timestamp_at(2), float("nan"), 0.0),
    ]
    valid_rows = distinct_time_rows + same_time_rows + distant_endpoint_rows
    repaired_df = repair_tracks(
        make_df(spark, (valid_rows + invalid_rows) * 2, TRACK_SCHEMA),
        "id",
        "sender",
        "time",
        1.0,
        str(tmp_path),
    )
    expected = {key: (False, x, y) for key, _, _, x, y in valid_rows} | {
        2: (True, 0.125, 0.0),
        6: (True, 0.0, 0.25),
    }
    assert collect_by_key(repaired_df.select("id", "is_spike", "x", "y")) == expected
    run_dir = find_latest_complete_run(spark, str(tmp_path), *REPAIR_TABLES)
    quarantine_reasons = collect_by_key(
        spark.read.parquet(f"{run_dir}/quarantine").select("id", "fault")
    )
    assert quarantine_reasons == {11: "no_track", 12: "no_time", 13: "no_position"}


def test_incomplete_run_is_skipped_and_not_overwritten(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/run=9/quarantine")
    repair_tracks(
        make_df(spark, [], TRACK_SCHEMA), "id", "sender", "time", 1.0, str(tmp_path)
    )
    assert (
        find_latest_complete_run(spark, str(tmp_path), *REPAIR_TABLES)
        == f"{tmp_path}/run=10"
    )
    assert spark.read.parquet(f"{tmp_path}/run=9/quarantine").count() == 3
