"""Column expressions for 2D coordinates, distances and grid cells.

The outlier grid's radius may be a number or a column, so a single query plan can evaluate several radii at once.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, explode, floor, lit, sequence, when

from outskirts.validation import require_radius

Radius = float | Column

COORDINATE_LIMIT = 1e9
CELL_COLUMNS = ("cell_i", "cell_j")

SIGNED = "signed"
TRUNCATE = "truncate"
CELL_RULES = (SIGNED, TRUNCATE)

SURE_OUTLIER = "sure_outlier"
UNCERTAIN = "uncertain"
INLIER = "inlier"
CELL_CLASSES = (SURE_OUTLIER, UNCERTAIN, INLIER)


def in_range(value: Column, limit: float = COORDINATE_LIMIT) -> Column:
    """Return true if the absolute value is below ``limit``, false for null and NaN. Supports predicate pushdown."""
    return value.isNotNull() & (value > -limit) & (value < limit)


def has_valid_coordinates() -> Column:
    """Return true for rows whose ``x`` and ``y`` are both non-null and in range."""
    return in_range(col("x")) & in_range(col("y"))


def squared_distance(x: Column, y: Column, other_x: Column, other_y: Column) -> Column:
    """Return the squared Euclidean distance. Comparing squares keeps the check exact at the radius boundary."""
    dx, dy = x - other_x, y - other_y
    return dx * dx + dy * dy


def radius_column(radius: Radius) -> Column:
    """Validate the radius and return it as a double column."""
    require_radius(radius)
    return lit(radius).cast("double")


def cell_side(radius: Radius) -> Column:
    """Return the outlier grid's cell side: a 3x3 block lies within the radius of its center cell, a 7x7 covers it."""
    return radius_column(radius) / (2 * math.sqrt(2))


def clique_cell_side(radius: float) -> float:
    """Return the largest cell side for which all points in a cell are mutual neighbors, even after rounding.

    Dividing a coordinate by the side can shift each cell edge by one ULP of that coordinate.
    If the radius is too small to allow for that margin, the side is a power of two, which makes the division exact.
    """
    require_radius(radius)
    side = radius / math.sqrt(2) * (1 - 1e-9)
    return max(
        side - 2 * math.ulp(COORDINATE_LIMIT), 2.0 ** math.floor(math.log2(side))
    )


def clique_cell_columns(radius: float) -> list[Column]:
    """Return the ``cell_i`` and ``cell_j`` columns for the grid defined by ``clique_cell_side``."""
    return [
        bucket(col(axis), clique_cell_side(radius)).alias(name)
        for axis, name in zip("xy", CELL_COLUMNS)
    ]


def cell_index(value: Column, side: Column, rule: str = SIGNED) -> Column:
    """Return the index of the cell containing a coordinate.

    Both rules truncate ``value / side`` toward zero. ``signed`` then subtracts one for negative values,
    which differs from ``floor`` on exact multiples. ``truncate`` does not, so its row 0 and column 0 are
    twice as wide as the others and can hide outliers.
    """
    if rule not in CELL_RULES:
        raise ValueError(f"rule must be one of {CELL_RULES}, got {rule!r}")
    truncated = (value / side).cast("long")
    return truncated - (value < 0).cast("long") if rule == SIGNED else truncated


def cell_columns(side: Column, rule: str = SIGNED) -> list[Column]:
    """Return the ``cell_i`` and ``cell_j`` columns derived from ``x`` and ``y``."""
    return [
        cell_index(col(axis), side, rule).alias(name)
        for axis, name in zip("xy", CELL_COLUMNS)
    ]


def cell_class(n3: Column, n7: Column, min_neighbors: int) -> Column:
    """Classify a cell by the point counts of its 3x3 and 7x7 blocks, both of which include the cell itself."""
    return (
        when(n7 <= min_neighbors, SURE_OUTLIER)
        .when(n3 <= min_neighbors, UNCERTAIN)
        .otherwise(INLIER)
    )


def bucket(value: Column, width: Column | float) -> Column:
    """Return the index of the fixed-width bucket containing a value."""
    return floor(value / width)


def explode_buckets(low: Column, high: Column, width: Column | float) -> Column:
    """Generate one row per ``bucket`` that overlaps the range from ``low`` to ``high``."""
    return explode(sequence(bucket(low, width), bucket(high, width)))
