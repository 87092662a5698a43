"""Format reports as human-readable lines in a single ``text`` column, sorted in display order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    bool_or,
    coalesce,
    col,
    explode,
    format_string,
    lit,
    when,
)

from outskirts.functions.parsing import format_decimal
from outskirts.operators.frames import union_by_name

# Format string and argument columns for each outlier report metric, in display order.
OUTLIER_LINES = {
    "heading": ("File %s", ["file_id"]),
    "bad_lines": ("Number of bad lines = %s", ["n"]),
    "points": ("Number of points = %s", ["n"]),
    "no_exact_part": ("Exact outliers are left out: the file has too many points", []),
    "outliers": ("Number of outliers = %s", ["n"]),
    "outlier": ("Point: (%s, %s)", ["x", "y"]),
    "sure": ("Number of sure outliers = %s", ["n"]),
    "uncertain": ("Number of uncertain points = %s", ["n"]),
    "cell": ("Cell: (%s, %s) Size = %s", ["cell_i", "cell_j", "n"]),
}

# Format string for each corpus report column, in display order.
CORPUS_LINES = {
    "n_documents": "Number of documents = %s",
    "n_words": "Number of distinct words in the documents = %s",
    "avg_word_length": "Average word length = %s",
}


def _format_double_columns(report: DataFrame) -> DataFrame:
    return report.withColumns(
        {
            name: format_decimal(col(name))
            for name, dtype in report.dtypes
            if dtype == "double"
        }
    )


def outlier_report_text(report: DataFrame) -> DataFrame:
    """Format each row of a stored outlier report as a line, with per-file headings if there are multiple files.

    Files with a point count but no outlier count get a note that exact outlier detection was skipped.
    """
    has_point_count, has_outlier_count = (
        bool_or(col("metric") == metric) for metric in ("points", "outliers")
    )
    files = report.groupBy("file_id").agg(
        (has_point_count & ~has_outlier_count).alias("left_out")
    )
    is_multi_file = report.agg(F.min("file_id") < F.max("file_id")).scalar()
    extra_metrics = array_compact(
        array(when(is_multi_file, "heading"), when(col("left_out"), "no_exact_part"))
    )
    extra_rows = files.withColumn("metric", extra_metrics).select(
        "file_id", explode("metric").alias("metric")
    )
    rows = union_by_name(extra_rows, _format_double_columns(report))
    line_exprs = [
        when(col("metric") == metric, format_string(template, *columns))
        for metric, (template, columns) in OUTLIER_LINES.items()
        if set(columns) <= set(report.columns)
    ]
    section_order = array_position(lit(list(OUTLIER_LINES)), col("metric"))
    return rows.orderBy("file_id", section_order, "place").select(
        coalesce(*line_exprs).alias("text")
    )


def corpus_report_text(report: DataFrame) -> DataFrame:
    """Format each column of a corpus report as a line."""
    lines = array(
        *(format_string(template, name) for name, template in CORPUS_LINES.items())
    )
    return _format_double_columns(report).select(explode(lines).alias("text"))
