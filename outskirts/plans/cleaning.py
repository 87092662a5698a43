"""Data cleaning jobs that split their input into a clean table and rejected rows.

Each job writes its tables as a new run under ``folder``. A run supersedes earlier ones once it is complete.
``sources.runs.find_latest_complete_run`` locates the current output given the table names, e.g. ``REMOVAL_TABLES``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from outskirts.functions.geometry import has_valid_coordinates, in_range
from outskirts.operators.gaps import impute_missing_coords
from outskirts.operators.neighbors import outliers
from outskirts.operators.points import parse_lines, filter_valid_points
from outskirts.operators.tracks import repair_spikes
from outskirts.operators.vectors import filter_valid_vectors, vector_validation_error
from outskirts.sources.runs import get_next_run_path
from outskirts.sources.scratch import materialize
from outskirts.sources.tables import publish
from outskirts.sources.text_files import read_points, write_points

INGEST_TABLES = ("points", "quarantine")
EXPORT_TABLES = ("point_files",)
REMOVAL_TABLES = ("kept", "outliers", "quarantine")
IMPUTATION_TABLES = ("vectors", "quarantine")
REPAIR_TABLES = ("tracks", "quarantine")


def split_valid_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse point lines and return the valid points and the raw invalid lines with their ``fault``."""
    parsed = parse_lines(lines.select("file_id", "line_no", "raw_line"))
    is_invalid = col("fault").isNotNull()
    return parsed.filter(~is_invalid).drop("raw_line", "fault"), parsed.filter(
        is_invalid
    ).drop("x", "y")


def ingest_point_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write valid lines to ``points`` and invalid lines to ``quarantine``, and return the stored points."""
    points, invalid_lines = split_valid_lines(lines)
    run_path = get_next_run_path(lines.sparkSession, folder)
    publish(invalid_lines, run_path, "quarantine")
    return publish(points, run_path, "points")


def export_points(points: DataFrame, folder: str, files: int) -> DataFrame:
    """Write the points to ``files`` text files under ``point_files`` and read them back, validating every line."""
    path = f"{get_next_run_path(points.sparkSession, folder)}/point_files"
    write_points(points, path, files)
    return read_points(points.sparkSession, path).select("x", "y")


def remove_outliers(
    df: DataFrame, key_col: str, radius: float, min_neighbors: int, folder: str
) -> DataFrame:
    """Split the input into ``kept``, ``outliers`` and ``quarantine`` (invalid coordinates), and return ``kept``.

    Rows with the same key are assumed to be redelivered copies and are deduplicated. Outliers are detected in a
    single pass against all valid points.
    """
    deduplicated = materialize(df.distinct())
    run_path = get_next_run_path(df.sparkSession, folder)
    publish(deduplicated.filter(~has_valid_coordinates()), run_path, "quarantine")
    points = filter_valid_points(deduplicated)
    outlier_points = publish(
        outliers(points, radius, min_neighbors), run_path, "outliers"
    )
    return publish(points.join(outlier_points, key_col, "left_anti"), run_path, "kept")


def repair_tracks(
    df: DataFrame,
    key_col: str,
    track_col: str,
    time_col: str,
    radius: float,
    folder: str,
) -> DataFrame:
    """Repair position spikes, then write and return the ``tracks`` table.

    Rows without a track ID, timestamp or valid coordinates go to ``quarantine`` with the reason in ``fault``.
    Rows with the same key are assumed to be redelivered copies and are deduplicated.
    """
    error_reason = when(col(track_col).isNull(), "no_track").when(
        col(time_col).isNull(), "no_time"
    )
    validated = df.withColumn(
        "fault", error_reason.when(~has_valid_coordinates(), "no_position")
    )
    run_path = get_next_run_path(df.sparkSession, folder)
    publish(
        validated.filter("fault IS NOT NULL").dropDuplicates([key_col]),
        run_path,
        "quarantine",
    )
    points = validated.filter("fault IS NULL").drop("fault").dropDuplicates([key_col])
    return publish(
        repair_spikes(points, key_col, track_col, time_col, radius), run_path, "tracks"
    )


def quarantine_invalid_vectors(
    df: DataFrame, key_col: str, vector_col: str, dims: int, folder: str
) -> DataFrame:
    """Write rows with invalid vectors to ``quarantine`` with their ``fault``, and return the valid vectors."""
    validated = df.withColumn("fault", vector_validation_error(col(vector_col), dims))
    publish(
        validated.filter(col("fault").isNotNull()),
        get_next_run_path(df.sparkSession, folder),
        "quarantine",
    )
    return filter_valid_vectors(df, key_col, vector_col, dims)


def impute_vectors(
    df: DataFrame, key_col: str, vector_col: str, dims: int, n_donors: int, folder: str
) -> DataFrame:
    """Write and return ``vectors``: the complete vectors plus those that ``impute_missing_coords`` can fill in.

    Vectors with the wrong length or no valid elements go to ``quarantine`` unchanged. If there are fewer than
    ``n_donors`` complete vectors, all incomplete vectors are quarantined. Keys must be unique.
    """
    complete = filter_valid_vectors(df, key_col, vector_col, dims)
    has_enough_donors = complete.limit(n_donors).count() == n_donors
    n_valid = when(
        size(vector_col) == dims,
        size(F.filter(vector_col, lambda value: in_range(value))),
    ).otherwise(0)
    run_path = get_next_run_path(df.sparkSession, folder)
    publish(
        df.filter(n_valid < (1 if has_enough_donors else dims)), run_path, "quarantine"
    )
    vectors = complete.selectExpr(
        "*", "0L AS n_filled", "CAST(array() AS ARRAY<BIGINT>) AS donor_ids"
    )
    if has_enough_donors:
        incomplete = df.filter(n_valid.between(1, dims - 1)).select(
            key_col, col(vector_col).cast("array<double>")
        )
        vectors = vectors.union(
            impute_missing_coords(
                incomplete.toDF("id", "coords"), complete, dims, n_donors
            )
        )
    return publish(
        vectors.toDF(key_col, vector_col, "n_filled", "donor_ids"), run_path, "vectors"
    )
