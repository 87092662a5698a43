"""Versioned outputs that a rerun replaces atomically, without deleting or overwriting data.

Each job run writes its tables to a new ``run=<n>`` subdirectory. The current output is the latest run in which Spark
committed every table, so incomplete runs are skipped. Concurrent writers to one directory are not supported.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from outskirts.sources.filesystem import list_directory, path_exists


def _list_run_numbers(spark: SparkSession, base_dir: str) -> list[int]:
    suffixes = (
        name.removeprefix("run=")
        for name in list_directory(spark, base_dir)
        if name.startswith("run=")
    )
    return sorted(map(int, filter(str.isdecimal, suffixes)), reverse=True)


def get_next_run_path(spark: SparkSession, base_dir: str) -> str:
    """Return the output directory for the next run."""
    return f"{base_dir}/run={max(_list_run_numbers(spark, base_dir), default=0) + 1}"


def find_latest_complete_run(
    spark: SparkSession, base_dir: str, *tables: str
) -> str | None:
    """Return the directory of the latest run that committed all of ``tables``, or None if there is none."""
    runs = (f"{base_dir}/run={number}" for number in _list_run_numbers(spark, base_dir))
    return next(
        (
            run
            for run in runs
            if all(path_exists(spark, f"{run}/{name}/_SUCCESS") for name in tables)
        ),
        None,
    )


class BatchRunStore:
    """Raw stream rows, including duplicates, partitioned by ``batch``, ``run`` and the SQL expression ``bucket``.

    A retried batch gets a new run and only its latest complete run is read, so retries are idempotent without a shuffle.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, bucket: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.bucket = bucket

    def _read(self, *run_paths: str) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, bucket bigint").option(
            "basePath", self.path
        )
        return reader.parquet(*run_paths).drop("batch", "run")

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and read it back with its ``bucket`` column."""
        run_path = get_next_run_path(self.spark, f"{self.path}/batch={batch_id}")
        df.withColumn("bucket", expr(self.bucket)).write.partitionBy("bucket").parquet(
            run_path
        )
        return self._read(run_path)

    def rows(self) -> DataFrame:
        """Read all batches with their ``bucket`` column. Requires at least one batch, and a complete run for each."""
        batch_dirs = (
            f"{self.path}/{name}"
            for name in list_directory(self.spark, self.path)
            if name.startswith("batch=")
        )
        latest_runs = {
            batch_dir: find_latest_complete_run(self.spark, batch_dir, ".")
            for batch_dir in batch_dirs
        }
        if incomplete_batches := [
            batch_dir for batch_dir, run_path in latest_runs.items() if run_path is None
        ]:
            raise RuntimeError(
                f"no complete run in {incomplete_batches[0]}: replay the feed into a new folder"
            )
        return self._read(*latest_runs.values())
