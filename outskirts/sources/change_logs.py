"""Tables stored as append-only change logs in plain Parquet, partitioned by ``batch`` and ``bucket``.

A batch writes one row per changed key, so write cost scales with the batch size rather than the table size.
Retrying a batch, e.g. after a failure, appends duplicate rows, which the read-side aggregations deduplicate.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by

from outskirts.operators.frames import sum_by_key
from outskirts.sources.filesystem import list_directory
from outskirts.sources.tables import read_parquet_or_empty

DEFAULT_BUCKETS = 8
# ID of the batch that holds the compacted state of a previous table.
COMPACTED_BATCH_ID = -1


def hash_bucket_sql(buckets: int, *exprs: str) -> str:
    """Return a SQL expression that hashes ``exprs`` into a fixed number of buckets."""
    return f"pmod(xxhash64({', '.join(exprs)}), {buckets})"


def collect_bucket_ids(df: DataFrame, bucket: str = "bucket") -> list[int]:
    """Collect the distinct bucket IDs of ``df`` to the driver."""
    return [row[0] for row in df.selectExpr(bucket).distinct().collect()]


class ChangeLog:
    """An append-only change log for a table keyed by ``keys``.

    ``bucket`` is a SQL expression that maps each key to an integer, with cardinality low enough to list. A batch ID
    must always identify the same changes. An interrupted batch may be partially visible until it is retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        bucket: str = "0",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.bucket = bucket

    def append(self, changes: DataFrame, batch_id: int) -> None:
        bucketed_df = changes.withColumns(
            {"batch": lit(batch_id), "bucket": expr(self.bucket)}
        )
        output_df = (
            bucketed_df
            if self.bucket == "0"
            else bucketed_df.hint("rebalance", "bucket")
        )
        output_df.write.mode("append").partitionBy("batch", "bucket").parquet(self.path)

    def rows(
        self, before: int | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the raw log rows with their ``batch`` and ``bucket`` columns, optionally pruning partitions."""
        df = read_parquet_or_empty(
            self.spark, self.path, f"{self.schema}, batch bigint, bucket bigint"
        )
        df = df if before is None else df.filter(col("batch") < before)
        return df if buckets is None else df.filter(col("bucket").isin(list(buckets)))

    def stored_buckets(self) -> set[int]:
        """Return the bucket IDs written by any batch, using partition directory names instead of scanning rows."""
        batch_dirs = (
            name
            for name in list_directory(self.spark, self.path)
            if name.startswith("batch=")
        )
        names = (
            name
            for batch_dir in batch_dirs
            for name in list_directory(self.spark, f"{self.path}/{batch_dir}")
        )
        return {
            int(name.removeprefix("bucket="))
            for name in names
            if name.startswith("bucket=")
        }

    def _values(self, df: DataFrame) -> list[str]:
        return [
            name for name in df.columns if name not in (*self.keys, "batch", "bucket")
        ]

    def latest(self, df: DataFrame | None = None) -> DataFrame:
        """Return the latest values per key, treating changes as upserts. ``df`` defaults to the full log."""
        df = self.rows() if df is None else df
        return df.groupBy(self.keys).agg(
            *(max_by(name, "batch").alias(name) for name in self._values(df))
        )

    def totals(self, df: DataFrame | None = None) -> DataFrame:
        """Sum the values per key across batches, treating changes as deltas. ``df`` defaults to the full log."""
        df = self.rows() if df is None else df
        deduplicated_df = (
            df.drop("bucket")
            .repartition(*self.keys)
            .dropDuplicates([*self.keys, "batch"])
        )
        return sum_by_key(deduplicated_df.drop("batch"), by=self.keys)
