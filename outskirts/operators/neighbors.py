"""Exact fixed-radius neighbor search in 2D.

Two points are neighbors if they are strictly closer than the radius, which includes points at the same position.
An outlier has fewer than ``min_neighbors`` neighbors. Columns other than ``x`` and ``y`` are passed through, and
each group of the ``by`` columns is processed independently.

Counting skips distance computations for points in dense cells. In a cell whose diagonal is the radius all points
are neighbors, so a cell with enough points needs no further checks. The remaining cells have only a few points
each, so joining them with all distinct positions matches each position a bounded number of times. The cost
therefore stays linear regardless of density.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from outskirts.operators.blocks import BLOCK_CELLS, BlockLayout
from outskirts.operators.frames import count_rows, repeat_rows
from outskirts.sources.scratch import materialize
from outskirts.validation import require_integer


def distance_join(
    probes: DataFrame,
    points: DataFrame,
    radius: float,
    by: Sequence[str] = (),
    block_cells: int = BLOCK_CELLS,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join each probe to the points closer than the radius, including itself. Point columns are prefixed ``other_``."""
    return BlockLayout(radius, by, block_cells).pairs(probes, points, sample=sample)


def find_neighbor_pairs(points: DataFrame, radius: float) -> DataFrame:
    """Return the neighbor graph of points with a unique ``point_id``, with each edge in both directions.

    The output is quadratic in the size of a dense cluster; to count neighbors, use the functions below.
    """
    points = points.select("point_id", "x", "y")
    # This is a self-join, so neither side is small enough to broadcast.
    return (
        distance_join(points.hint("merge"), points, radius)
        .filter(col("point_id") != col("other_point_id"))
        .select(
            "point_id", col("other_point_id").alias("neighbor_id"), "squared_distance"
        )
    )


def _count(
    layout: BlockLayout,
    probes: DataFrame,
    points: DataFrame,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add ``neighbors`` to deduplicated probes drawn from ``points``, then repeat each row ``_copies`` times."""
    grouped_pairs = layout.pairs(
        probes, points, by_position=True, sample=sample
    ).groupBy(probes.columns)
    return repeat_rows(
        grouped_pairs.agg((F.sum("other_points") - 1).alias("neighbors")), "_copies"
    )


def add_capped_neighbor_counts(
    points: DataFrame, radius: float, cap: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add each point's neighbor count as ``neighbors``, capped at ``cap``."""
    require_integer("cap", cap, at_least=0)
    layout = BlockLayout(radius, by)
    cap_col = lit(cap).cast("long")
    flagged_points = materialize(layout.mark_crowds(points, cap))
    sparse_points = count_rows(
        flagged_points.filter("NOT crowded"), "_copies", points.columns
    )
    sparse_counts = _count(layout, sparse_points, points).withColumn(
        "neighbors", least("neighbors", cap_col)
    )
    return sparse_counts.unionByName(
        flagged_points.filter("crowded").select(
            *points.columns, cap_col.alias("neighbors")
        )
    )


def outliers(
    points: DataFrame,
    radius: float,
    min_neighbors: int,
    by: Sequence[str] = (),
    among: DataFrame | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Return the points with fewer than ``min_neighbors`` neighbors, with their count as ``neighbors``.

    If ``among``, a subset of the points, is given, only that subset is evaluated; all points still count as neighbors.
    Pass a materialized ``sample_for_skew`` of the points as ``sample`` to skip the scan that detects skewed blocks.
    """
    require_integer("min_neighbors", min_neighbors)
    layout = BlockLayout(radius, by)
    sparse_points = layout.sparse_rows(
        points if among is None else among, min_neighbors
    )
    return _count(layout, sparse_points, points, sample).filter(
        col("neighbors") < min_neighbors
    )
