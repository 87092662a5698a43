"""Assign rows to shards using best-fit-decreasing bin packing, without splitting any group across shards.

Spark computes each group's size and numbers the groups of each size. The packing is planned from the size histogram
alone, which has at most √(2 · total size) rows: 14 million for 100 TB, and far fewer in practice. The plan
maps ranges of group numbers to shards and is joined back to the groups and their rows. The result is equivalent to a
single global packing, but no task has to hold an entire shard, size class or group.
"""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from outskirts.llm.best_fit import best_fit_decreasing, find_bin_capacity
from outskirts.operators.skew import lookup_join, salted_join
from outskirts.sources.scratch import materialize
from outskirts.validation import require_integer

MAX_SHARDS = 1 << 20
# Groups of the same size are joined to the plan in buckets of this many, so a common size does not become a hot key.
STRETCH_GROUPS = 4096


def add_row_number(
    df: DataFrame, key: str, order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row number per ``key``, ordered by ``order_by``, which must be unique.

    A large key is spread across multiple tasks.
    """
    partitioned = df.repartitionByRange(key, *order_by).sortWithinPartitions(
        key, *order_by
    )
    indexed = materialize(
        partitioned.withColumns(
            {"range": spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy(key, "range").agg(
        F.min(name).alias("first"), count("*").alias("n")
    )
    preceding_rows = F.sum("n").over(Window.partitionBy(key).orderBy("range")) - col(
        "n"
    )
    offsets = materialize(
        partition_stats.select(
            key, "range", (preceding_rows - col("first")).alias("shift")
        )
    )
    joined = lookup_join(indexed, offsets, [key, "range"])
    return joined.select(*df.columns, (col(name) + col("shift")).alias(name))


def _plan_shards(
    groups: DataFrame, capacity: int | None, shards: int | None
) -> DataFrame:
    """Build the packing plan, which maps each ``size`` and ``[first, stop)`` range of group numbers to a ``shard``."""
    size_counts = (
        groups.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    histogram = np.column_stack([column.to_numpy() for column in size_counts.columns])
    if capacity is None:
        capacity = find_bin_capacity(histogram, shards)
    if np.minimum(histogram[:, 0], capacity) @ histogram[:, 1] > MAX_SHARDS * capacity:
        raise ValueError(
            f"a capacity of {capacity} needs more than {MAX_SHARDS} shards"
        )
    runs = np.fromiter(
        chain.from_iterable(best_fit_decreasing(histogram, capacity)), np.int64
    ).reshape(-1, 4)
    return groups.sparkSession.createDataFrame(
        pa.table(list(runs.T), ["size", "first", "stop", "shard"])
    )


def _assign_groups_to_shards(
    groups: DataFrame, capacity: int | None, shards: int | None
) -> DataFrame:
    plan_buckets = expr(
        f"explode(sequence(first div {STRETCH_GROUPS}, (stop - 1) div {STRETCH_GROUPS}))"
    )
    plan = materialize(
        _plan_shards(groups, capacity, shards).withColumn("stretch", plan_buckets)
    )
    numbered = add_row_number(groups, "size", ["group"], "number")
    bucket = expr(f"number div {STRETCH_GROUPS}")
    candidates = lookup_join(
        numbered.withColumn("stretch", bucket), plan, ["size", "stretch"]
    )
    return candidates.filter("number >= first AND number < stop").select(
        "group", col("shard").cast("int")
    )


def assign_shards(
    df: DataFrame,
    size: Column,
    group: Column,
    order_by: Column,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add a ``shard`` column, shared by all rows of a ``group``, and a ``slot`` within it, ordered by ``order_by``.

    Pass either ``capacity``, the maximum total ``size`` per shard, to use as few shards as the packing finds, or
    ``shards``, to use the tightest capacity that stays within that shard count. A group that exceeds the capacity gets
    its own shard. Shard and slot numbers are zero-based and contiguous.

    Groups of equal size are placed in order of their key's hash, and ties for best fit go to the lowest shard. Null is
    a valid group, a null or negative size counts as 0, and nulls in ``order_by`` sort first. Rows that tie on
    ``order_by``, including duplicates, get consecutive slots. Other columns pass through and are shuffled twice;
    existing ``shard`` or ``slot`` columns are replaced.
    """
    if (capacity is None) == (shards is None):
        raise ValueError("give either a capacity or a number of shards")
    require_integer(
        *(("shards", shards) if capacity is None else ("capacity", capacity)),
        at_least=1,
    )
    keyed = materialize(
        df.select(
            struct("*").alias("row"),
            greatest(size.cast("long"), lit(0)).alias("size"),
            # A hash collision is harmless: the two groups just end up in the same shard.
            xxhash64(group).alias("group"),
            order_by.alias("order"),
            monotonically_increasing_id().alias("copy"),
        )
    )
    groups = materialize(keyed.groupBy("group").agg(F.sum("size").alias("size")))
    sharded = materialize(
        salted_join(
            keyed,
            _assign_groups_to_shards(groups, capacity, shards),
            ["group"],
            salt="copy",
        )
    )
    numbered = add_row_number(sharded, "shard", ["order", "group", "copy"], "slot")
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return numbered.select(*passthrough_cols, "shard", "slot")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory with ``shard=<n>`` partitions.

    Multiple tasks may write to the same shard. Reading its files in filename order yields the rows in ``slot`` order.
    """
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
