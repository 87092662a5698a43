"""General-purpose DataFrame helpers shared by the other operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    percentile_approx,
    sequence,
    shiftright,
    spark_partition_id,
)

from outskirts.functions.aggregates import total
from outskirts.validation import require_integer

SOURCE_BYTES_PER_PARTITION = 1 << 20
_SPAN_BITS = 20


def repartition_evenly(
    df: DataFrame, partitions: int | None = None, cache: bool = False
) -> DataFrame:
    """Repartition round-robin (one partition per core by default) and optionally cache the result."""
    if partitions is None:
        partitions = df.sparkSession.sparkContext.defaultParallelism
    require_integer("partitions", partitions, at_least=1)
    repartitioned = df.repartition(partitions)
    return repartitioned.persist() if cache else repartitioned


def ensure_min_partitions(df: DataFrame, partitions: int) -> DataFrame:
    """Repartition a file scan into ``partitions``, skipping the shuffle if it already has at least that many splits."""
    require_integer("partitions", partitions, at_least=1)
    return (
        df
        if df.rdd.getNumPartitions() >= partitions
        else repartition_evenly(df, partitions)
    )


def estimate_expansion_partitions(df: DataFrame) -> int:
    """Estimate a partition count from the source table sizes, for narrow rows that fan out after a shuffle.

    Without an explicit count, Spark coalesces partitions by shuffle size, which is a poor predictor of a task's
    memory use after the fan-out. The result is capped at ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    source_bytes = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        source_bytes // SOURCE_BYTES_PER_PARTITION,
    )
    return min(target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_by_keys(df: DataFrame, partitions: int, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` into a fixed number of ``partitions`` that Spark will not coalesce.

    Spark already keeps one partition per core, so up to that count the input is returned unchanged, which may
    avoid a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(partitions, *keys) if partitions > cores else df


def count_rows(df: DataFrame, output_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Count rows, including duplicates, per group or for the whole DataFrame."""
    return df.groupBy(*by).agg(count("*").alias(output_col))


def cross_join_params(df: DataFrame, **choices: Iterable) -> DataFrame:
    """Cross join the rows with every combination of a few parameter values, adding one column per parameter."""
    for name, values in choices.items():
        df = df.withColumn(name, explode(lit(list(dict.fromkeys(values)))))
    return df


def build_param_grid(spark: SparkSession, **choices: Iterable) -> DataFrame:
    """Build a DataFrame with one row per combination of a few parameter values."""
    return cross_join_params(spark.range(1, numPartitions=1).select(), **choices)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Expand aggregated duplicates by repeating each row the number of times given in ``count_col``."""
    return df.withColumn(count_col, explode(sequence(lit(1), count_col))).drop(
        count_col
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(*dfs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum all non-key columns of the DataFrames per key, giving a full outer join of counts in a single shuffle."""
    combined = union_by_name(*dfs)
    return combined.groupBy(*by).agg(
        *(total(name).alias(name) for name in combined.columns if name not in by)
    )


def top_n_per_group(
    df: DataFrame,
    limit: int,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    The limit is applied within each partition before the shuffle, so a skewed group never reaches a single
    task in full. Spark does this automatically for small limits.
    """
    require_integer("limit", limit, at_least=0)

    def rank_and_limit(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)

    if not by:
        df = df.orderBy(*order_by).limit(limit)
    elif limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(df, *by, spark_partition_id())
    return rank_and_limit(df, *by).withColumn(rank_col, col(rank_col).cast("long"))


def add_running_total(
    df: DataFrame, order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add a cumulative sum of ``value_col`` over the unique integer ``order_col``, avoiding a single-task sort."""
    spans = df.withColumn("_span", shiftright(order_col, _SPAN_BITS))
    preceding_sum = F.sum(value_col).over(Window.orderBy("_span")) - col(value_col)
    offsets = sum_by_key(spans.select("_span", value_col), by=["_span"]).select(
        "_span", preceding_sum.alias(output_col)
    )
    local_sum = F.sum(value_col).over(Window.partitionBy("_span").orderBy(order_col))
    return spans.join(offsets, "_span").select(
        *df.columns, (col(output_col) + local_sum).alias(output_col)
    )


def split_by_range(df: DataFrame, column: str, parts: int) -> list[DataFrame]:
    """Split a DataFrame into consecutive ranges of about equal size on a non-null numeric or time column."""
    require_integer("parts", parts, at_least=2)
    quantiles = percentile_approx(
        column, [part / parts for part in range(1, parts)], 100
    )
    # Collect the boundaries as strings so timestamps round-trip through Python without time zone conversion.
    boundary_strings = df.agg(quantiles.cast("array<string>")).first()[0] or [None] * (
        parts - 1
    )
    boundaries = [
        lit(value).cast(df.schema[column].dataType) for value in boundary_strings
    ]
    lower_filters = [lit(True), *(col(column) > boundary for boundary in boundaries)]
    upper_filters = [*(col(column) <= boundary for boundary in boundaries), lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]
