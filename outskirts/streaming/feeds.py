"""Base classes for checkpointed streaming jobs, and a helper to replay a table as a stream."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from outskirts.operators.frames import split_by_range
from outskirts.sources.change_logs import ChangeLog, collect_bucket_ids
from outskirts.sources.filesystem import get_size_bytes
from outskirts.sources.scratch import materialize, new_scratch_path, scratch_scope

# Keep state on executor disks instead of the JVM heap, and upload only the changelog for each micro-batch.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def replay_as_stream(
    df: DataFrame, order_col: str = "arrival_time", num_batches: int = 3
) -> DataFrame:
    """Replay a table as a file stream, split into micro-batches by ranges of ``order_col``, as in a backfill."""
    spark = df.sparkSession
    source_dir = new_scratch_path(spark, "inbox")
    for batch_df in split_by_range(df, order_col, num_batches):
        batch_df.write.mode("append").parquet(source_dir)
    # Allow 15% headroom so that a slightly larger split still fits in one micro-batch.
    batch_bytes = int(1.15 * get_size_bytes(spark, source_dir) / num_batches)
    return (
        spark.readStream.schema(df.schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(source_dir)
    )


class StreamingJob(ABC):
    """Base class for a streaming job that keeps its checkpoint and tables in one directory.

    On restart, Spark retries the unfinished micro-batch with the same batch ID, and the tables handle retries
    idempotently. A job recreated on the same directory therefore resumes without losing or duplicating rows.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's tables."""

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        """Build the job's stream writers, each with its own checkpoint location."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.store(batch_df, batch_id)

        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        return [writer.option("checkpointLocation", f"{self.folder}/checkpoint")]

    def start(self, stream_df: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start the streaming queries in the background. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        return [
            (writer.trigger(**trigger) if trigger else writer).start()
            for writer in self.writers(stream_df)
        ]

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all currently available data, stop the queries and return the result."""
        queries = self.start(stream_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()


class StatefulAggregationJob(StreamingJob):
    """A job that keeps running totals in Spark's state store and appends the updated ones to a change log.

    State grows with the number of keys, so RocksDB is used unless the session configures another provider.
    """

    output_mode = "update"
    totals: ChangeLog

    def start(self, stream_df: DataFrame, **trigger) -> list[StreamingQuery]:
        # A query copies the session config at startup, so these settings can be reverted afterwards.
        conf = stream_df.sparkSession.conf
        unset_keys = [key for key in STATE_STORE_CONFIG if conf.get(key, None) is None]
        try:
            for key in unset_keys:
                conf.set(key, STATE_STORE_CONFIG[key])
            return super().start(stream_df, **trigger)
        finally:
            for key in unset_keys:
                conf.unset(key)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.totals.latest()


class TumblingWindowJob(StreamingJob):
    """A job that produces one report per tumbling event-time window.

    Partial counts are stored with one bucket per window. Each micro-batch appends its partial counts and recomputes
    the reports for the affected windows. No state is held in memory, so no watermark is needed: the latest window
    is always reported, and out-of-order files cause no data loss.
    """

    partials: ChangeLog
    reports: ChangeLog

    @abstractmethod
    def count(self, batch_df: DataFrame) -> DataFrame:
        """Compute the partial counts for one micro-batch."""

    @abstractmethod
    def report(self, partials: DataFrame) -> DataFrame:
        """Build one report per window from all of that window's partial counts."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_partials = materialize(self.count(batch_df))
        self.partials.append(batch_partials, batch_id)
        affected_partials = self.partials.rows(
            buckets=collect_bucket_ids(batch_partials, self.partials.bucket)
        )
        self.reports.append(
            self.report(self.partials.totals(affected_partials)), batch_id
        )

    def result(self) -> DataFrame:
        return self.reports.latest()
