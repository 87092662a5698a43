"""Tests for reading and writing point and document files. The malformed lines are synthetic."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from outskirts.functions.parsing import format_decimal
from outskirts.plans.cleaning import EXPORT_TABLES, export_points
from outskirts.sources import text_files
from outskirts.sources.runs import find_latest_complete_run
from outskirts.sources.scratch import materialize
from tests.support import collect_by_key, make_df, make_points_df, collect_multiset


def test_read_points_accepts_whitespace_and_missing_trailing_newline(spark, tmp_path):
    (tmp_path / "points.txt").write_bytes(b" 1 ,2 \r\n1e3,-2\n7.25,\t.5")
    points_df = text_files.read_points(spark, str(tmp_path / "points.txt"))
    assert collect_by_key(points_df) == {
        0: (1.0, 2.0),
        1: (1000.0, -2.0),
        2: (7.25, 0.5),
    }


@pytest.mark.parametrize(
    "line", ["", "1,", "1", "1,2,3", "x,y", "nan,1", "1d,1", "1e9,0"]
)
def test_malformed_line_raises_even_on_count(spark, tmp_path, line):
    (tmp_path / "points.txt").write_text(f"1,2\n{line}\n3,4\n")
    with pytest.raises(SparkRuntimeException, match="bad point line"):
        text_files.read_points(spark, str(tmp_path / "points.txt")).count()


@pytest.mark.parametrize(
    "read",
    [text_files.read_points, text_files.read_point_lines, text_files.read_documents],
)
def test_missing_path_raises_file_not_found(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError):
        read(spark, str(tmp_path / "absent"))


def exported_line_counts(spark, output_dir):
    part_files = Path(
        find_latest_complete_run(spark, str(output_dir), *EXPORT_TABLES)
    ).glob("point_files/part-*")
    return [len(part_file.read_text().splitlines()) for part_file in part_files]


def test_export_is_balanced_lossless_and_superseded_by_rerun(spark, tmp_path):
    rng = np.random.default_rng(0)
    positions = rng.normal(size=(400, 2)) * 10.0 ** rng.integers(-300, 8, (400, 2))
    points_df = materialize(make_points_df(spark, positions).coalesce(1))
    assert collect_multiset(
        export_points(points_df, str(tmp_path), files=4)
    ) == collect_multiset(points_df.select("x", "y"))
    assert exported_line_counts(spark, tmp_path) == [100] * 4
    subset_df = points_df.filter("point_id < 49")
    assert collect_multiset(
        export_points(subset_df, str(tmp_path), files=7)
    ) == collect_multiset(subset_df.select("x", "y"))
    assert exported_line_counts(spark, tmp_path) == [7] * 7


def test_export_writes_all_files_with_fewer_points_than_files(spark, tmp_path):
    points_df = make_points_df(spark, [(1, 2), (3, 4), (5, 6)])
    assert collect_multiset(
        export_points(points_df, str(tmp_path), files=8)
    ) == collect_multiset(points_df.select("x", "y"))
    assert len(exported_line_counts(spark, tmp_path)) == 8


def test_line_order_is_preserved_across_part_files_and_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines_df = session.range(3000).selectExpr(
        "least(id % 5, 1)", "id", "string(id) AS text"
    )
    lines_df = lines_df.toDF("file_id", "line_no", "raw_line")
    text_files.write_point_lines(lines_df.repartition(4), str(tmp_path / "files"))
    assert len(list(tmp_path.glob("files/file_id=1/part-*"))) > 1
    reloaded_df = text_files.read_point_lines(session, str(tmp_path / "files")).orderBy(
        "file_id", "line_order"
    )
    assert [int(row.raw_line) for row in reloaded_df.collect()] == sorted(
        range(3000), key=lambda n: n % 5 > 0
    )


def test_format_decimal_matches_python_repr(spark):
    numbers = [
        0.0,
        -0.0,
        5.0,
        0.001,
        -0.0004,
        1e-4,
        1.5e-5,
        -1e-5,
        1e-300,
        1e7,
        123456789.25,
        1e16,
    ]
    formatted_df = make_df(spark, enumerate(numbers), "id bigint, v double").select(
        "id", format_decimal(col("v"))
    )
    assert collect_by_key(formatted_df) == dict(enumerate(map(repr, numbers)))
