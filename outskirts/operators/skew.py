"""Mitigate data skew in shuffles by salting hot keys, which splits each one across several buckets (slices)."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from outskirts.operators.frames import repartition_by_keys

SLICE_ROWS = 25_000
SAMPLE_RATE = 0.002
# The target bucket size is also at least 1 / TABLE_PARTS of the table, so there are fewer than TABLE_PARTS hot keys.
TABLE_PARTS = 10_000
BROADCAST_ROWS = 500_000


def _rows_per_slice(n_rows: float) -> float:
    return max(SLICE_ROWS, n_rows / TABLE_PARTS)


def largest_groups(sample: DataFrame, key: Column | str) -> list[tuple[int, float]]:
    """Return each non-null key that needs multiple buckets, with its row count estimated from ``sample_for_skew``."""
    key_sizes = (
        sample.select(key)
        .toDF("key")
        .rollup("key")
        .agg((count("*") / SAMPLE_RATE).alias("size"))
    )
    # The rollup's grand total has a null key. The limit leaves room for that row and every hot key.
    size_by_key = dict(
        key_sizes.filter(col("size") > SLICE_ROWS)
        .orderBy(desc("size"))
        .limit(TABLE_PARTS)
        .collect()
    )
    rows_per_bucket = _rows_per_slice(size_by_key.pop(None, 0))
    return [(key, size) for key, size in size_by_key.items() if size > rows_per_bucket]


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Sample rows for hot key detection. The sample only affects partitioning, never the result."""
    return rows.sample(SAMPLE_RATE, seed=0)


def add_row_id(rows: DataFrame, name: str, among: Column | None = None) -> DataFrame:
    """Add a unique ID that is safe to use as a shuffle key, for all rows or those matching the condition ``among``.

    A retried task may receive its rows in a different order. Sorting first, as Spark does before round-robin
    partitioning, keeps the IDs deterministic; with a random salt, a lost executor could drop or duplicate rows.
    """
    row_hash = xxhash64(
        *rows.columns, *(col(column).isNull() for column in rows.columns)
    )
    sort_key = row_hash if among is None else when(among, row_hash)
    return rows.sortWithinPartitions(sort_key.asc_nulls_last()).withColumn(
        name, monotonically_increasing_id()
    )


class SaltingPlan:
    """The number of salt buckets for each 64-bit key: a power of four for hot keys, otherwise one."""

    def __init__(self, key_sizes: Sequence[tuple[int, float]]):
        self._keys_by_slices = defaultdict(list)
        rows_per_bucket = _rows_per_slice(sum(size for _, size in key_sizes))
        for key, size in key_sizes:
            n_buckets = 4
            while n_buckets * rows_per_bucket < size:
                n_buckets *= 4
            self._keys_by_slices[n_buckets].append(f"{key}L")

    def _slices(self, key: str) -> Column:
        tiers = sorted(self._keys_by_slices.items(), reverse=True)
        cases = " ".join(
            f"WHEN {key} IN ({', '.join(keys)}) THEN {n_buckets}L"
            for n_buckets, keys in tiers
        )
        return expr(f"CASE {cases} ELSE 1L END")

    def deal(
        self, rows: DataFrame, key: str, salt: Column | str | None = None
    ) -> DataFrame:
        """Assign each row a salt bucket ``_slice`` for its ``key``, round-robin so that duplicates are spread too.

        This requires a sort. To avoid it, pass a ``salt`` column whose values vary among the rows of each key.
        """
        if not self._keys_by_slices:
            return rows.withColumn("_slice", expr("0L"))
        n_buckets = self._slices(key)
        if salt is not None:
            return rows.withColumn("_slice", pmod(xxhash64(salt), n_buckets))
        round_robin_index = col("_slice") + spark_partition_id()
        return add_row_id(rows, "_slice", among=n_buckets > 1).withColumn(
            "_slice", round_robin_index % n_buckets
        )

    def copy(self, rows: DataFrame, key: str) -> DataFrame:
        """Replicate each row to every salt bucket ``_slice`` of its ``key``."""
        if not self._keys_by_slices:
            return rows.withColumn("_slice", expr("0L"))
        return rows.withColumn(
            "_slice", explode(sequence(lit(0), self._slices(key) - 1))
        )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample: DataFrame | None = None,
    salt: str | None = None,
    partitions: int = 1,
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of ``rows`` and replicating their ``lookup`` rows per bucket.

    Pass a ``sample`` if one is available without computing all of ``rows``. For ``salt``, see ``SaltingPlan.deal``.
    If both sides are large, set ``partitions`` above the core count to keep Spark from joining in too few tasks.
    """

    def repartition_and_join(
        left: DataFrame, right: DataFrame, on: list[str]
    ) -> DataFrame:
        return repartition_by_keys(left, partitions, *on).join(
            repartition_by_keys(right, partitions, *on), on, how
        )

    key_hash = xxhash64(*keys)
    hot_keys = largest_groups(
        sample_for_skew(rows) if sample is None else sample, key_hash
    )
    if not hot_keys:
        return repartition_and_join(rows, lookup, list(keys))
    plan = SaltingPlan(hot_keys)
    salted = plan.deal(rows.withColumn("_key", key_hash), "_key", salt)
    replicated = plan.copy(lookup.withColumn("_key", key_hash), "_key")
    return repartition_and_join(
        salted.drop("_key"), replicated.drop("_key"), [*keys, "_slice"]
    ).drop("_slice")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with a narrow, materialized lookup table: a broadcast join if its row count is small, else a salted join."""
    if lookup.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)
