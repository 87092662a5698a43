"""Detect and repair single-point spikes in tracks, the time-ordered positions of one sender."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from outskirts.functions.clock import epoch_micros
from outskirts.functions.geometry import squared_distance
from outskirts.sources.scratch import materialize
from outskirts.validation import require_radius


def with_lag_and_lead(
    df: DataFrame, track: str, order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add ``_previous`` and ``_next``: the lag and lead of the non-null ``value`` per track, or null at its ends.

    ``order_by`` must be unique within a track. One window per track would send a skewed track to a single task, so the
    table is range-partitioned evenly. Only a track's first and last row in each range go through a track-wide window.
    """
    ranged = df.repartitionByRange(track, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    range_window = Window.partitionBy(track, "_range").orderBy(*order_by)
    track_window = Window.partitionBy(track).orderBy(*order_by)
    exprs = {"_previous": F.lag(value), "_next": F.lead(value)}
    windowed = materialize(
        ranged.withColumns(
            {name: expr.over(range_window) for name, expr in exprs.items()}
        ).drop("_range")
    )
    is_boundary = col("_previous").isNull() | col("_next").isNull()
    boundary_fills = {
        name: coalesce(name, expr.over(track_window)) for name, expr in exprs.items()
    }
    return windowed.filter(~is_boundary).unionByName(
        windowed.filter(is_boundary).withColumns(boundary_fills)
    )


def repair_spikes(
    points: DataFrame, key: str, track: str, time: str, radius: float
) -> DataFrame:
    """Flag spikes as ``is_spike`` and interpolate their positions.

    Points must have a unique ``key``, a ``track`` and a timezone-naive ``time``. A spike is at least the radius away
    from both the previous and the next row, while those two are closer than the radius to each other. It is linearly
    interpolated between them by time, or set to their midpoint if no time elapsed. Ties on time are ordered by key,
    a track's endpoints are never spikes, and only the original positions are used.
    """
    require_radius(radius)
    current = struct("x", "y", epoch_micros(col(time)).alias("micros"))
    lag, lead = col("_previous"), col("_next")

    def is_close(first: Column, second: Column) -> Column:
        return (
            squared_distance(first["x"], first["y"], second["x"], second["y"])
            < radius * radius
        )

    is_spike = coalesce(
        is_close(lag, lead) & ~is_close(current, lag) & ~is_close(current, lead),
        lit(False),
    )
    fraction = coalesce(
        try_divide(current["micros"] - lag["micros"], lead["micros"] - lag["micros"]),
        lit(0.5),
    )
    repaired = {
        axis: when(
            col("is_spike"), lag[axis] + fraction * (lead[axis] - lag[axis])
        ).otherwise(col(axis))
        for axis in "xy"
    }
    flagged = with_lag_and_lead(points, track, [time, key], current).withColumn(
        "is_spike", is_spike
    )
    return flagged.withColumns(repaired).drop("_previous", "_next")
