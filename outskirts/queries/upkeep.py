"""Table maintenance queries: data cleaning and incremental merges."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from outskirts.functions.clock import timestamp_ntz_literal
from outskirts.functions.geometry import CELL_COLUMNS
from outskirts.operators.edits import apply_edits, find_status_changes, get_latest_edits
from outskirts.operators.frames import sum_by_key, split_by_range
from outskirts.plans.cleaning import remove_outliers, repair_tracks
from outskirts.plans.merges import CellSizeStore, PointStore, WordCountStore
from outskirts.queries.inputs import (
    PICKUP_MIN_NEIGHBORS,
    PICKUP_RADIUS,
    SURVEY_MIN_NEIGHBORS,
    SURVEY_RADIUS,
    estimate_num_buckets,
    load_corpus,
    load_survey_points,
)
from outskirts.sources.scratch import materialize, new_scratch_path
from outskirts.sources.tables import read_table

NUM_EDIT_BATCHES = 2
SPIKE_RADIUS = 0.3
MERGE_CUTOFF = datetime(2025, 3, 10)


def _merge_edit_batches(
    store: PointStore | CellSizeStore, spark: SparkSession, data_dir: str
) -> None:
    store.start(load_survey_points(spark, data_dir))
    edits = read_table(spark, data_dir, "survey_edits")
    for batch_id, batch_edits in enumerate(
        split_by_range(edits, "arrival_time", NUM_EDIT_BATCHES), start=1
    ):
        store.merge(batch_edits, batch_id)


def outlier_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickups after removing duplicates, rows with invalid coordinates and outliers."""
    pickups = read_table(spark, data_dir, "pickups").select(
        "pickup_id", "device_id", "fleet", "x", "y"
    )
    return remove_outliers(
        pickups,
        "pickup_id",
        PICKUP_RADIUS,
        PICKUP_MIN_NEIGHBORS,
        new_scratch_path(spark, "removal"),
    )


def device_track_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each device's track, with position spikes replaced by linear interpolation over time."""
    pickups = read_table(spark, data_dir, "pickups").select(
        "pickup_id", "device_id", "event_time", "x", "y"
    )
    tracks = repair_tracks(
        pickups,
        "pickup_id",
        "device_id",
        "event_time",
        SPIKE_RADIUS,
        new_scratch_path(spark, "tracks"),
    )
    return tracks.select("pickup_id", "device_id", "is_spike", "x", "y")


def edited_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored point table after merging all edit batches in arrival order."""
    store = PointStore(
        spark,
        new_scratch_path(spark, "points"),
        estimate_num_buckets(spark, data_dir, "survey_points"),
    )
    _merge_edit_batches(store, spark, data_dir)
    return store.points()


def cell_size_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's stored point count before and after merging all edits."""
    num_buckets = estimate_num_buckets(spark, data_dir, "survey_points")
    store = CellSizeStore(
        spark, new_scratch_path(spark, "cell-sizes"), SURVEY_RADIUS, num_buckets
    )
    _merge_edit_batches(store, spark, data_dir)
    return sum_by_key(
        store.sizes(before=1).toDF(*CELL_COLUMNS, "size_before"),
        store.sizes().toDF(*CELL_COLUMNS, "size_after"),
        by=CELL_COLUMNS,
    )


def outlier_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points that the edits insert, delete or reclassify, including unedited points whose status changes."""
    before = load_survey_points(spark, data_dir)
    after = materialize(
        apply_edits(
            before, get_latest_edits(read_table(spark, data_dir, "survey_edits"))
        )
    )
    return find_status_changes(before, after, SURVEY_RADIUS, SURVEY_MIN_NEIGHBORS)


def word_count_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's stored count for the first week and after merging the later documents."""
    store = WordCountStore(spark, new_scratch_path(spark, "word-counts"))
    documents = load_corpus(spark, data_dir)
    is_before_cutoff = col("arrival_time") < timestamp_ntz_literal(MERGE_CUTOFF)
    store.merge(documents.filter(is_before_cutoff), batch=0)
    store.merge(documents.filter(~is_before_cutoff), batch=1)
    return sum_by_key(
        store.counts(before=1).toDF("word", "n_before"), store.counts(), by=["word"]
    )
