"""Readers and writers for point files (headerless 'x,y' lines) and document files (one document per line).

The only line terminators are LF, CR and CRLF. Any "file" may also be a directory of part files, for parallel writes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    when,
)

from outskirts.operators.frames import repartition_evenly, union_by_name
from outskirts.operators.points import parse_points
from outskirts.sources.filesystem import (
    list_directory,
    find_first_data_file,
    require_path,
    write_small_file,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    require_path(spark, path)
    text_df = spark.read.text(path)
    if not text_df.inputFiles() and (skipped_file := find_first_data_file(spark, path)):
        skip_rules = "names that start with '_' or '.', and subfolders not named like 'file_id=1'"
        raise FileNotFoundError(
            f"cannot read {skipped_file}: Spark skips {skip_rules}; move or rename the file"
        )
    return text_df


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read every line, including blank lines, as ``text`` with a unique ``doc_id``."""
    return (
        _read_text(spark, path)
        .select(monotonically_increasing_id(), "value")
        .toDF("doc_id", "text")
    )


def write_documents(documents: DataFrame, path: str) -> None:
    """Write each non-null ``text`` as an LF-terminated line to a new directory."""
    text = col("text")
    # Readers strip a BOM at the start of a file, so prepend a second one if the first row begins with its own.
    is_first_row = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    bom_escaped = when(
        is_first_row & text.startswith(BYTE_ORDER_MARK),
        concat(lit(BYTE_ORDER_MARK), text),
    )
    documents.filter(text.isNotNull()).select(bom_escaped.otherwise(text)).write.text(
        path
    )


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Read a point file as ``x`` and ``y`` with a unique ``point_id``. Any malformed line fails the job."""
    lines = _read_text(spark, path).select(monotonically_increasing_id(), "value")
    return parse_points(lines.toDF("point_id", "raw_line"))


def write_points(points: DataFrame, path: str, num_files: int) -> None:
    """Write points evenly across ``num_files`` files in a new directory, with round-trip double precision."""
    repartition_evenly(points.select("x", "y"), num_files).select(
        concat_ws(",", "x", "y")
    ).write.text(path)
    # Spark writes no file for an empty partition, so pad the output with empty files.
    num_written = sum(
        name.startswith("part-") for name in list_directory(points.sparkSession, path)
    )
    for part_index in range(num_written, num_files):
        write_small_file(
            points.sparkSession, f"{path}/part-{part_index:05}-empty.txt", ""
        )


def read_point_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the unparsed lines of point files as ``file_id``, ``raw_line`` and a ``line_order`` sort key.

    A directory partitioned by ``file_id=<n>`` holds multiple files. Any other input is a single file with ID 0,
    which gets a null placeholder line so that it appears in reports even when it is empty.
    """
    text_df = _read_text(spark, path)
    file_name = col("_metadata.file_name")
    line_order = struct(
        length(file_name).alias("name_length"),
        file_name,
        col("_metadata.file_block_start"),
        monotonically_increasing_id().alias("row"),
    )
    file_id = col("file_id") if "file_id" in text_df.columns else lit(0)
    lines = text_df.select(file_id.cast("long"), line_order, "value").toDF(
        "file_id", "line_order", "raw_line"
    )
    if "file_id" in text_df.columns or not text_df.inputFiles():
        return lines
    return union_by_name(lines, spark.range(1, numPartitions=1).toDF("file_id"))


def write_point_lines(lines: DataFrame, path: str) -> None:
    """Write every ``raw_line`` to a new directory, partitioned by ``file_id`` and sorted by ``line_no``.

    Lines are range-partitioned, so a large file is written in parallel as consecutive part files.
    """
    sort_cols = ["file_id", "line_no"]
    sorted_df = lines.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    # An embedded line break would split the line, and a BOM could be stripped on read, making a malformed line valid.
    sanitized_line = regexp_replace(
        "raw_line", f"[\r\n{BYTE_ORDER_MARK}]", "\N{REPLACEMENT CHARACTER}"
    )
    sorted_df.select("file_id", sanitized_line).write.partitionBy("file_id").text(path)
