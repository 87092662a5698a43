"""I/O for the standard input tables, each stored as ``<name>.parquet`` in one directory, and for job output tables."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.sources.filesystem import path_exists, get_size_bytes

SCHEMAS = {
    "pickups": "pickup_id bigint, device_id bigint, fleet string, x double, y double, "
    "event_time timestamp_ntz, arrival_time timestamp_ntz",
    "pickup_reviews": "review_id bigint, pickup_id bigint, is_bad boolean, reviewed_at timestamp_ntz",
    "probe_points": "probe_id bigint, x double, y double, arrival_time timestamp_ntz",
    "survey_points": "point_id bigint, x double, y double",
    "survey_edits": "edit_id bigint, point_id bigint, edit_kind string, x double, y double, "
    "edited_at timestamp_ntz, arrival_time timestamp_ntz",
    "point_lines": "line_id bigint, file_id bigint, line_no bigint, raw_line string",
    "run_requests": "request_id bigint, file_id bigint, arg_d string, arg_m string, "
    "arrival_time timestamp_ntz",
    "feature_vectors": "vector_id bigint, coords array<double>",
    "embeddings": "vec_id bigint, embedding array<float>",
    "corpus_lines": "doc_id bigint, source string, text string, "
    "event_time timestamp_ntz, arrival_time timestamp_ntz",
    "documents": "doc_id bigint, text string",
}

# Below this size per core, a table may have too few row groups to use every core.
SMALL_BYTES_PER_CORE = 16 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a document table, repartitioning it across all cores if small, as tokenizing costs far more than reading."""
    documents = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    if (
        get_size_bytes(spark, f"{data_dir}/{name}.parquet")
        < num_cores * SMALL_BYTES_PER_CORE
    ):
        return documents.repartition(num_cores, "doc_id")
    return documents


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist yet."""
    return spark.read.schema(schema).parquet(
        *([path] if path_exists(spark, path) else [])
    )


def publish(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table under ``folder`` and read it back. Fails if the table already exists."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")
