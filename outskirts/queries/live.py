"""Streaming jobs, each run to completion on a table replayed as a stream in arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from outskirts.queries.inputs import (
    PICKUP_MIN_NEIGHBORS,
    PICKUP_RADIUS,
    TIMED_MIN_NEIGHBORS,
    estimate_num_buckets,
    load_corpus,
    load_pickup_points,
)
from outskirts.sources.scratch import new_scratch_path
from outskirts.sources.tables import read_table
from outskirts.streaming.documents import HourlyVocabulary, StreamingWordCounts
from outskirts.streaming.feeds import replay_as_stream
from outskirts.streaming.points import (
    DailyOutlierBounds,
    StreamingCellSizes,
    PointIngestionJob,
    ProbeAlerts,
    SlidingWindowOutliers,
)

MAX_LATENESS = timedelta(hours=1)
SLIDING_WINDOW_DURATION = timedelta(hours=24)


def _pickup_stream(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return replay_as_stream(
        read_table(spark, data_dir, "pickups").select(
            *columns, "x", "y", "arrival_time"
        )
    )


def stream_point_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the point line stream, quarantine invalid lines and return running totals per file."""
    job = PointIngestionJob(spark, new_scratch_path(spark, "intake"))
    return job.catch_up(
        replay_as_stream(read_table(spark, data_dir, "point_lines"), "line_id")
    )


def stream_cell_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed pickups per cell, deduplicating redelivered rows."""
    job = StreamingCellSizes(
        spark, new_scratch_path(spark, "cell-sizes"), "pickup_id", PICKUP_RADIUS
    )
    return job.catch_up(_pickup_stream(spark, data_dir, "pickup_id"))


def stream_daily_outlier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the grid's daily outlier bounds from pickups that arrived at most one hour late."""
    job = DailyOutlierBounds(
        spark,
        new_scratch_path(spark, "daily"),
        PICKUP_RADIUS,
        TIMED_MIN_NEIGHBORS,
        MAX_LATENESS,
    )
    return job.catch_up(_pickup_stream(spark, data_dir, "event_time"))


def stream_sliding_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pickups with too few neighbors in their trailing 24-hour window, including all late-arriving rows."""
    work_dir = new_scratch_path(spark, "sliding")
    job = SlidingWindowOutliers(
        spark,
        work_dir,
        "pickup_id",
        PICKUP_RADIUS,
        TIMED_MIN_NEIGHBORS,
        SLIDING_WINDOW_DURATION,
    )
    return job.catch_up(_pickup_stream(spark, data_dir, "pickup_id", "event_time"))


def stream_probe_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for probes that the stored pickup grid classifies as sure outliers or uncertain."""
    num_buckets = estimate_num_buckets(spark, data_dir, "pickups")
    job = ProbeAlerts(
        spark,
        new_scratch_path(spark, "alerts"),
        PICKUP_RADIUS,
        PICKUP_MIN_NEIGHBORS,
        num_buckets,
    )
    job.learn(load_pickup_points(spark, data_dir))
    return job.catch_up(replay_as_stream(read_table(spark, data_dir, "probe_points")))


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in the document stream and record when each was first seen."""
    return StreamingWordCounts(spark, new_scratch_path(spark, "word-counts")).catch_up(
        replay_as_stream(load_corpus(spark, data_dir))
    )


def stream_hourly_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly corpus statistics from documents that arrived at most one hour late."""
    job = HourlyVocabulary(spark, new_scratch_path(spark, "hourly"), MAX_LATENESS)
    return job.catch_up(replay_as_stream(load_corpus(spark, data_dir)))
