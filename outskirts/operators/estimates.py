"""Estimates with stated error bounds, for sizing a job or scoring dense areas."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    lit,
    try_divide,
    xxhash64,
)

from outskirts.functions.aggregates import distinct_sketch, total
from outskirts.functions.geometry import CELL_COLUMNS, cell_columns, radius_column
from outskirts.operators.blocks import BlockLayout
from outskirts.operators.frames import (
    sum_by_key,
    count_rows,
    cross_join_params,
    estimate_expansion_partitions,
    build_param_grid,
)
from outskirts.operators.grid import assign_cells
from outskirts.operators.skew import salted_join
from outskirts.operators.stencils import disc_stencils, aggregate_stencils
from outskirts.sources.scratch import materialize
from outskirts.validation import require_integer

# At this resolution, a cell's diagonal is just under a quarter of the radius.
CELLS_PER_RADIUS = 5.7
# A smaller sample would lose accuracy without saving time, since the table scans dominate the cost.
MIN_SAMPLE = 25_000
MAX_SAMPLE = 2_000_000


def estimate_occupied_cells(points: DataFrame, radii: Sequence[float]) -> DataFrame:
    """Return the point count and a HyperLogLog estimate of the number of non-empty cells for each radius ``d``."""
    sketch = distinct_sketch(xxhash64(*CELL_COLUMNS))
    counts = (
        assign_cells(cross_join_params(points, d=radii), col("d"))
        .groupBy("d")
        .agg(count("*").alias("n_points"), hll_sketch_estimate(sketch).alias("n_cells"))
    )
    return sum_by_key(counts, build_param_grid(points.sparkSession, d=radii), by=["d"])


def estimate_neighbors(points: DataFrame, radius: float) -> DataFrame:
    """Add an uncapped estimate of ``neighbors``, at the same cost in dense and sparse areas.

    Each point is snapped to the center of a small cell, so the estimate lies between the true counts at
    0.75 and 1.25 times the radius.
    """
    with_cell = points.select(
        "*", *cell_columns(radius_column(radius) / CELLS_PER_RADIUS)
    )
    stencils = {
        f"part{i}": stencil for i, stencil in enumerate(disc_stencils(CELLS_PER_RADIUS))
    }
    stencil_counts = aggregate_stencils(
        count_rows(with_cell, "cell_size", CELL_COLUMNS), **stencils
    )
    estimates = stencil_counts.select(
        *CELL_COLUMNS, (sum(map(col, stencils)) - 1).alias("neighbors")
    )
    return salted_join(
        with_cell,
        estimates,
        CELL_COLUMNS,
        partitions=estimate_expansion_partitions(points),
    ).drop(*CELL_COLUMNS)


def estimate_outlier_share(
    points: DataFrame,
    radius: float,
    min_neighbors: int,
    tolerance: float = 0.005,
    risk: float = 1e-6,
) -> DataFrame:
    """Return ``n_points`` and an ``outlier_share`` within ``tolerance``, with failure probability ``risk``.

    A sample sized by Hoeffding's inequality is classified exactly. The sample size does not grow with the table,
    so the sample is broadcast and the full table is only scanned, never shuffled or materialized.
    """
    require_integer("min_neighbors", min_neighbors)
    sample_size = max(MIN_SAMPLE, math.log(2 / risk) / (2 * tolerance**2))
    if sample_size > MAX_SAMPLE:
        raise ValueError(
            f"this tolerance and risk need a sample of over {MAX_SAMPLE} points; count exactly instead"
        )
    layout = BlockLayout(radius)
    points = points.select("x", "y")
    n_points = points.count()
    sample = materialize(
        points.sample(min(1.0, sample_size / max(n_points, 1)), seed=0)
    )
    probes = layout.sparse_rows(sample, min_neighbors)
    match_counts = count_rows(
        layout.broadcast_pairs(probes, points), "found", probes.columns
    )
    share = try_divide(
        total("_copies", col("found") <= min_neighbors), lit(sample.count())
    )
    return match_counts.agg(
        lit(n_points).cast("long").alias("n_points"), share.alias("outlier_share")
    )
