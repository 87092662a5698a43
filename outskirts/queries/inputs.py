"""Input loaders and per-dataset parameters shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.operators.points import filter_valid_points
from outskirts.sources.change_logs import DEFAULT_BUCKETS
from outskirts.sources.filesystem import get_size_bytes
from outskirts.sources.tables import read_table, read_text_table

PICKUP_RADIUS = 0.02
PICKUP_MIN_NEIGHBORS = 10
# A 12- or 24-hour window contains far fewer pickups than the full feed, so it uses a lower threshold.
TIMED_MIN_NEIGHBORS = 3
SWEEP_RADII = (0.005, 0.01, 0.02, 0.04, 0.08)
SWEEP_THRESHOLDS = (3, 10, 30)

SURVEY_RADIUS = 1.0
SURVEY_MIN_NEIGHBORS = 3

TOP_N_SMALL = 5
TOP_N_LARGE = 100

BUCKET_BYTES = 1 << 30


def load_pickup_points(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the given columns plus ``x`` and ``y`` for pickups with valid coordinates, without deduplicating."""
    return filter_valid_points(read_table(spark, data_dir, "pickups")).select(
        *columns, "x", "y"
    )


def load_survey_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``point_id``, ``x`` and ``y`` for the ``survey_points`` rows with valid coordinates."""
    return filter_valid_points(read_table(spark, data_dir, "survey_points"))


def load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``corpus_lines``, which has one document per row."""
    return read_text_table(spark, data_dir, "corpus_lines")


def estimate_num_buckets(spark: SparkSession, data_dir: str, table: str) -> int:
    """Estimate the bucket count for a derived table from the size of its input table."""
    return (
        DEFAULT_BUCKETS
        + get_size_bytes(spark, f"{data_dir}/{table}.parquet") // BUCKET_BYTES
    )
