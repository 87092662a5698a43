"""Test shard assignment against a sequential best-fit-decreasing reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from outskirts.llm import queries, sharding
from outskirts.llm.best_fit import OpenBins, best_fit_decreasing, find_bin_capacity
from outskirts.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    read_parquet_rows,
    write_corpus,
)
from tests.support import make_df, collect_multiset

SIZED_ROW_SCHEMA = "id bigint, bytes bigint, family string"


def reference_bin_packing(sizes, capacity):
    """Return the best-fit bin index for each item. ``sizes`` must be sorted in descending order."""
    free_space, assignments = [], []
    for size in sizes:
        candidates = [
            (free, bin_id) for bin_id, free in enumerate(free_space) if free >= size
        ]
        if not candidates:
            free_space.append(max(capacity, size))
        assignments.append(min(candidates)[1] if candidates else len(free_space) - 1)
        free_space[assignments[-1]] -= size
    return assignments


def size_histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def shard(df, **limit):
    return assign_shards(df, col("bytes"), col("family"), col("id"), **limit)


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        shards[row.shard].append(row)
    assert sorted(shards) == list(range(len(shards)))
    assert all(
        [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


@given(st.lists(st.integers(0, 40), max_size=120), st.integers(1, 60))
def test_run_length_packing_matches_reference(sizes, capacity):
    assignments = [
        run.bin
        for run in best_fit_decreasing(size_histogram(sizes), capacity)
        for _ in range(run.first, run.stop)
    ]
    assert assignments == reference_bin_packing(sorted(sizes, reverse=True), capacity)


@given(st.lists(st.integers(1, 1000), min_size=1, max_size=60), st.integers(1, 20))
def test_bin_capacity_is_sufficient_and_tight(sizes, n_bins):
    capacity = find_bin_capacity(size_histogram(sizes), n_bins)
    sizes = sorted(sizes, reverse=True)
    assert max(reference_bin_packing(sizes, capacity)) < n_bins
    assert (
        capacity in (1, *sizes)
        or max(reference_bin_packing(sizes, capacity - 1)) >= n_bins
    )


def test_open_bins_tree_stays_balanced():
    bins = OpenBins()
    for i in range(5000):
        bins.add(i, i)
    assert [bins.pop_tightest(1000) for _ in range(3000)] == [
        (i, i) for i in range(1000, 4000)
    ]
    assert bins.pop_tightest(5000) is None and bins.root.height <= 1.45 * math.log2(
        2000
    )


def test_packing_plan_stays_compact_for_billions_of_groups():
    histogram = [(size, 10**6) for size in range(15_000, 0, -1)]
    total = sum(size * count for size, count in histogram)
    runs = list(best_fit_decreasing(histogram, 10**11))
    assert total > 10**14 and len(runs) < 20_000
    assert 1 + max(run.bin for run in runs) == math.ceil(total / 10**11)


def test_packing_matches_reference_with_skewed_groups_and_sizes(
    spark, monkeypatch, tiny_slices
):
    monkeypatch.setattr(sharding, "STRETCH_GROUPS", 7)
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    rows = [
        (i, *rng.choice([(9, "hot"), (50, str(i)), (rng.randrange(300), str(i % 150))]))
        for i in range(900)
    ]
    result = (
        shard(make_df(spark, rows, SIZED_ROW_SCHEMA), capacity=1000)
        .withColumn("hash", xxhash64("family"))
        .collect()
    )

    sizes = Counter()
    for row in result:
        sizes[row.hash] += row.bytes
    groups = sorted(sizes, key=lambda group: (-sizes[group], group))
    expected = dict(
        zip(groups, reference_bin_packing([sizes[group] for group in groups], 1000))
    )
    assert sorted(row[:3] for row in result) == rows and all(
        row.shard == expected[row.hash] for row in result
    )
    assert all(
        shard_rows == sorted(shard_rows)
        for shard_rows in group_by_shard(result).values()
    )


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (None, None, None),
        (1, -5, None),
        *[(2, 4, "a")] * 2,
        (3, 30, "b"),
        (4, 3, "c"),
    ]
    df = make_df(spark, rows, SIZED_ROW_SCHEMA).selectExpr(
        "*", "'own' AS row", "1 AS `a.b`", "'old' AS Shard", "'old' AS slot"
    )
    result = shard(df, capacity=10)
    assert result.columns == ["id", "bytes", "family", "row", "a.b", "shard", "slot"]
    expected = [(None, 0, 0), (1, 0, 1), (3, 0, 2), (2, 1, 0), (2, 1, 1), (4, 2, 0)]
    assert collect_multiset(result.select("id", "shard", "slot")) == Counter(expected)


@pytest.mark.parametrize(
    "limit",
    [
        {},
        {"capacity": 5, "shards": 5},
        {"shards": 0},
        {"capacity": 1.5},
        {"capacity": 1},
    ],
)
def test_rejects_invalid_limits(spark, monkeypatch, limit):
    monkeypatch.setattr(sharding, "MAX_SHARDS", 2)
    with pytest.raises(ValueError, match="capacity|shards"):
        shard(
            make_df(spark, [(i, 1, str(i)) for i in range(3)], SIZED_ROW_SCHEMA),
            **limit,
        )


def test_write_shards_preserves_row_order(spark, tmp_path):
    assigned = shard(
        make_df(
            spark, [(-i, 1 + i % 9, str(i % 70)) for i in range(300)], SIZED_ROW_SCHEMA
        ),
        shards=3,
    )
    write_shards(assigned, str(tmp_path / "shards"))
    for shard_id, shard_rows in group_by_shard(assigned.collect()).items():
        files = sorted((tmp_path / "shards" / f"shard={shard_id}").glob("*.parquet"))
        assert [
            i for file in files for i in pq.ParquetFile(file).read()["id"].to_pylist()
        ] == [row.id for row in shard_rows]


def validate_and_get_shard_sizes(spark, data_dir):
    """Check that every document is present and duplicate texts share a shard, then return sorted shard sizes in bytes."""
    result = queries.document_shards(spark, data_dir).collect()
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_parquet_rows(data_dir, "documents", "doc_id", "text")
    ]
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    )
    assert Counter((*row[:4], row.grown_shard) for row in result) == expected
    assert len({(row.text_crc32, row.shard) for row in result}) == len(
        {text for _, text in texts}
    )
    return sorted(
        sum(row.size for row in shard_rows)
        for shard_rows in group_by_shard(result).values()
    )


def test_document_shards_query_produces_16_balanced_shards(spark, larger_dir):
    shard_sizes = validate_and_get_shard_sizes(spark, larger_dir)
    assert len(shard_sizes) == 16 and shard_sizes[-1] < 1.002 * shard_sizes[0]


def test_oversized_groups_leave_other_shards_balanced(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (i, generate_text(i * (i % 3 > 0), 1 + i % 3 * (i % 90)) * 9)
            for i in range(900)
        ),
    ]
    rows += [(i, generate_text(0, 300)) for i in range(450)]
    *balanced_sizes, duplicates_size, largest_size = validate_and_get_shard_sizes(
        spark, write_corpus(tmp_path, [(*row, None, None) for row in rows])
    )
    assert (
        len(balanced_sizes) == 14
        and balanced_sizes[-1]
        < 1.01 * balanced_sizes[0]
        < duplicates_size
        < largest_size
    )


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert validate_and_get_shard_sizes(spark, write_corpus(tmp_path, [])) == []
