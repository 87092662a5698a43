"""Word statistics over a stream of documents."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    length,
    lit,
    posexplode_outer,
)

from outskirts.functions.aggregates import total
from outskirts.functions.clock import truncate_to_hour, is_on_time
from outskirts.functions.text import split_tokens
from outskirts.operators.words import explode_tokens
from outskirts.sources.change_logs import ChangeLog
from outskirts.streaming.feeds import TumblingWindowJob, StatefulAggregationJob


class StreamingWordCounts(StatefulAggregationJob):
    """Track each word's running count and the earliest ``arrival_time`` of a document containing it."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "word string, n bigint, first_seen timestamp_ntz"
        self.totals = ChangeLog(spark, f"{folder}/word_counts", schema, ["word"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        words = explode_tokens(stream_df, ["arrival_time"])
        return words.groupBy("word").agg(
            F.count("*").alias("n"), F.min("arrival_time").alias("first_seen")
        )


class HourlyVocabulary(TumblingWindowJob):
    """Count documents, tokens and distinct words per hourly ``event_time`` window, excluding late rows."""

    def __init__(self, spark: SparkSession, folder: str, allowed_delay: timedelta):
        super().__init__(spark, folder)
        self.allowed_delay = allowed_delay
        base_schema = "hour_start timestamp_ntz, n_documents bigint, n_tokens bigint"
        hour_bucket = "unix_date(date(hour_start)) * 24L + hour(hour_start)"
        self.partials = ChangeLog(
            spark,
            f"{folder}/partials",
            f"{base_schema}, word string",
            ["hour_start", "word"],
            hour_bucket,
        )
        self.reports = ChangeLog(
            spark,
            f"{folder}/reports",
            f"{base_schema}, n_words bigint, avg_word_length double",
            ["hour_start"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        on_time_df = stream_df.filter(is_on_time(self.allowed_delay))
        return on_time_df.select(
            truncate_to_hour(col("event_time")).alias("hour_start"), "text"
        )

    def count(self, batch_df: DataFrame) -> DataFrame:
        # Count each document once: at its first token, or at the null row posexplode_outer emits for null text.
        is_first_token = coalesce("position", lit(0)) == 0
        return (
            batch_df.select(
                "hour_start", posexplode_outer(split_tokens()).alias("position", "word")
            )
            .groupBy("hour_start", "word")
            .agg(
                count_if(is_first_token).alias("n_documents"),
                F.count("word").alias("n_tokens"),
            )
        )

    def report(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy("hour_start").agg(
            total("n_documents").alias("n_documents"),
            total("n_tokens").alias("n_tokens"),
            F.count("word").alias("n_words"),
            avg(length("word")).alias("avg_word_length"),
        )
