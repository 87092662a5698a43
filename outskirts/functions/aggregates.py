"""Aggregate expressions shared by the operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, hll_sketch_agg, lit, when

# 2 ** 14 registers give a distinct count a standard error of about 0.8%.
SKETCH_BITS = 14


def total(col_name: str, condition: Column | None = None) -> Column:
    """Sum a column over the rows matching ``condition``. Returns 0 rather than null if no rows match."""
    value = col(col_name) if condition is None else when(condition, col(col_name))
    return coalesce(F.sum(value), lit(0))


def distinct_sketch(value: Column) -> Column:
    """Build a mergeable HyperLogLog sketch of the distinct non-null values."""
    return hll_sketch_agg(value, SKETCH_BITS)
