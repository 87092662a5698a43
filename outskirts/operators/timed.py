"""Exact spatiotemporal neighbors: points only count if their non-null ``event_time`` is within a time window.

Each step makes an extra scan to detect skew, unless a materialized ``sample_for_skew`` is passed as ``sample``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, explode, lit, pmod, sequence, when

from outskirts.functions.clock import epoch_micros, to_micros
from outskirts.functions.geometry import CELL_COLUMNS, clique_cell_columns
from outskirts.operators.blocks import BlockLayout
from outskirts.operators.frames import top_n_per_group, repeat_rows
from outskirts.operators.neighbors import distance_join
from outskirts.validation import require_integer

# Number of preceding and following rows, in time order, that each point is compared with before the join.
PREFILTER_ROWS = 24
# Many points become probes, each replicated to every block and period it overlaps. Wide ones reduce that replication.
JOIN_BLOCK_CELLS = 8
JOIN_PERIOD_SPANS = 4


@dataclass(frozen=True)
class TimeWindow:
    """The interval before and after a point's event time in which neighbors count, inclusive at both ends."""

    before: timedelta
    after: timedelta = timedelta(0)

    def __post_init__(self):
        if self.before <= timedelta(0) or self.after < timedelta(0):
            raise ValueError(
                f"before must be positive and after not negative, got {self}"
            )

    def ends(self, time: Column) -> tuple[Column, Column]:
        """Return the inclusive start and end of the window around ``time``. All values are in microseconds."""
        return time - to_micros(self.before), time + to_micros(self.after)


def _time_bucket(time: Column, length: timedelta) -> Column:
    return call_function(
        "div", time - pmod(time, to_micros(length)), lit(to_micros(length))
    )


def _with_micros(points: DataFrame) -> DataFrame:
    return points.withColumn("micros", epoch_micros(col("event_time")))


def _drop_local_inliers(
    batches: Iterator[pa.RecordBatch],
    radius: float,
    min_neighbors: int,
    span: TimeWindow,
) -> Iterator[pa.RecordBatch]:
    """Drop rows that have at least ``min_neighbors`` neighbors among the ``PREFILTER_ROWS`` rows on either side."""
    before = to_micros(span.before)
    after = to_micros(span.after)
    for batch in batches:
        columns = [batch[name].to_numpy() for name in ("x", "y", "micros")]
        neighbor_counts = np.zeros(batch.num_rows, np.int32)
        for offset in range(1, PREFILTER_ROWS + 1):
            dx, dy, dt = (values[offset:] - values[:-offset] for values in columns)
            within_radius = dx * dx + dy * dy < radius * radius
            neighbor_counts[:-offset] += within_radius & (-before <= dt) & (dt <= after)
            neighbor_counts[offset:] += within_radius & (-after <= dt) & (dt <= before)
        yield batch.filter(neighbor_counts < min_neighbors)


def find_outlier_candidates(
    points: DataFrame,
    radius: float,
    min_neighbors: int,
    span: TimeWindow,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Return a sparse subset with at least one copy of every point that has fewer than ``min_neighbors`` neighbors.

    Most points are ruled out by the rows adjacent in time within their block. Of the rest, a point has all earlier
    points in its cell and period as neighbors, so only the first ``min_neighbors`` of each such group are kept.
    """
    require_integer("min_neighbors", min_neighbors)
    # Sort by all columns, so that ties on event time are broken deterministically across task retries.
    sort_keys = ["micros", *points.columns]
    sorted_points = BlockLayout(radius).sorted_in_blocks(
        _with_micros(points), sort_keys, sample
    )
    prefilter = partial(
        _drop_local_inliers, radius=radius, min_neighbors=min_neighbors, span=span
    )
    period = _time_bucket(col("micros"), span.before).alias("period")
    bucketed = sorted_points.mapInArrow(prefilter, sorted_points.schema).select(
        "*", *clique_cell_columns(radius), period
    )
    return top_n_per_group(
        bucketed, max(min_neighbors, 0), sort_keys, [*CELL_COLUMNS, "period"]
    ).select(points.columns)


def count_spatiotemporal_neighbors(
    probes: DataFrame,
    points: DataFrame,
    key: str,
    radius: float,
    span: TimeWindow,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add ``neighbors`` and ``copies``, the number of points with the same ``key``, to each probe.

    Probes must be a distinct subset of the points. If the points have a ``copies`` column, it is used as a row weight.
    """
    time = col("micros")
    period_length = JOIN_PERIOD_SPANS * (span.before + span.after)
    copies = (col("copies") if "copies" in points.columns else lit(1)).alias("copies")
    same_key_copies = F.sum(when(col(key) == col(f"other_{key}"), col("other_copies")))
    periods = sequence(
        *(_time_bucket(bound, period_length) for bound in span.ends(time))
    )
    exploded_probes = _with_micros(probes).withColumn("period", explode(periods))
    period = _time_bucket(time, period_length).alias("period")
    bucketed = _with_micros(points).select(key, "x", "y", copies, time, period)
    bucketed_sample = (
        None if sample is None else _with_micros(sample).select("x", "y", period)
    )
    # Force a sort-merge join: Spark ignores the exploded rows when estimating the probes' size for a broadcast.
    return (
        distance_join(
            exploded_probes.hint("merge"),
            bucketed,
            radius,
            ["period"],
            JOIN_BLOCK_CELLS,
            bucketed_sample,
        )
        .filter(col("other_micros").between(*span.ends(time)))
        .groupBy(probes.columns)
        .agg(
            (F.sum("other_copies") - 1).alias("neighbors"),
            same_key_copies.alias("copies"),
        )
    )


def find_spatiotemporal_outliers(
    points: DataFrame,
    key: str,
    radius: float,
    min_neighbors: int,
    span: TimeWindow,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Return the outliers with their ``neighbors`` in the time window. Rows sharing a ``key`` must be exact duplicates."""
    probes = find_outlier_candidates(
        points, radius, min_neighbors, span, sample
    ).distinct()
    counts = count_spatiotemporal_neighbors(probes, points, key, radius, span, sample)
    return repeat_rows(counts.filter(col("neighbors") < min_neighbors), "copies")
