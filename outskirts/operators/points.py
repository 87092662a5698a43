"""Point tables: rows with double columns ``x`` and ``y``. Rows at the same position are separate points."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    format_string,
    inline,
    lit,
    raise_error,
    regexp_count,
    struct,
    substring_index,
    when,
)

from outskirts.functions.aggregates import total
from outskirts.functions.geometry import has_valid_coordinates
from outskirts.functions.parsing import is_blank, is_decimal_pair

LINE_ERROR_CODES = ("blank", "wrong_fields", "bad_number", "out_of_range")


def filter_valid_points(df: DataFrame) -> DataFrame:
    """Keep the rows with valid coordinates. The spatial operators expect their input to have passed this filter."""
    return df.filter(has_valid_coordinates())


def bounding_box_aggs() -> list[Column]:
    """Return the aggregate expressions for the bounding box of a group's points."""
    return [
        aggregate(axis).alias(f"{name}_{axis}")
        for axis in "xy"
        for name, aggregate in (("min", F.min), ("max", F.max))
    ]


def profile_points(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows, valid points and distinct positions of each group, and compute its bounding box."""
    valid_coords = [
        when(has_valid_coordinates(), col(axis)).alias(axis) for axis in "xy"
    ]
    position_counts = df.groupBy(*by, *valid_coords).agg(count("*").alias("n_rows"))
    return position_counts.groupBy(*by).agg(
        total("n_rows").alias("n_rows"),
        total("n_rows", col("x").isNotNull()).alias("n_points"),
        count("x").alias("n_positions"),
        *bounding_box_aggs(),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` as 'x,y'.

    A valid line gets ``x`` and ``y``; an invalid one gets the first of ``LINE_ERROR_CODES`` that applies as ``fault``.
    A null line gets neither.
    """
    line = col("raw_line")
    fields = [
        substring_index(line, ",", side).try_cast("double").alias(axis)
        for axis, side in (("x", 1), ("y", -1))
    ]
    # Filters cannot be pushed down through a generator, so each line is matched and cast only once.
    parsed = lines.select(
        "*", inline(array(when(is_decimal_pair(line), struct(*fields))))
    )
    error_code = (
        when(has_valid_coordinates() | line.isNull(), None)
        .when(col("x").isNotNull(), "out_of_range")
        .when(is_blank(line), "blank")
        .when(regexp_count(line, lit(",")) != 1, "wrong_fields")
        .otherwise("bad_number")
    )
    return parsed.withColumns(
        {
            **{axis: when(has_valid_coordinates(), col(axis)) for axis in "xy"},
            "fault": error_code,
        }
    )


def parse_points(lines: DataFrame) -> DataFrame:
    """Replace ``raw_line`` with ``x`` and ``y``. Any invalid line fails the job, even if the job only counts rows."""
    message = format_string("bad point line (%s): '%s'", "fault", "raw_line")
    is_point = when(col("fault").isNull(), col("raw_line").isNotNull()).otherwise(
        raise_error(message)
    )
    return parse_lines(lines).filter(is_point).drop("raw_line", "fault")


def validate_files(lines: DataFrame) -> DataFrame:
    """Report for each ``file_id`` whether it passes validation, its error counts and its first invalid ``line_no``."""
    counts_by_error = (
        parse_lines(lines)
        .groupBy("file_id", "fault")
        .agg(count("*").alias("n"), F.min("line_no").alias("line_no"))
    )
    error_code = col("fault")
    return counts_by_error.groupBy("file_id").agg(
        total("n").alias("n_lines"),
        total("n", error_code.isNull()).alias("n_good"),
        *(
            total("n", error_code == name).alias(f"n_{name}")
            for name in LINE_ERROR_CODES
        ),
        F.min(when(error_code.isNotNull(), col("line_no"))).alias("first_bad_line"),
        bool_and(error_code.isNull()).alias("accepted"),
    )
