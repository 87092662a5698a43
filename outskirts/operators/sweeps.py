"""Parameter sweeps that evaluate several radii (column ``d``) and thresholds (column ``m``) in one pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, monotonically_increasing_id, when

from outskirts.operators.frames import (
    sum_by_key,
    count_rows,
    top_n_per_group,
    cross_join_params,
    build_param_grid,
)
from outskirts.operators.grid import compute_bounds_by_threshold, cell_sizes
from outskirts.operators.skew import sample_for_skew
from outskirts.operators.tile_joins import compute_local_knn_bounds, count_within_radius
from outskirts.operators.tiles import sort_by_z_order, xy_to_coords, build_tile_index
from outskirts.sources.scratch import materialize
from outskirts.validation import require_radius


def _build_sweep_grid(
    points: DataFrame, radii: Sequence[float], thresholds: Sequence[int]
) -> DataFrame:
    for radius in radii:
        require_radius(radius)
    return build_param_grid(points.sparkSession, d=radii, m=thresholds).withColumn(
        "m", col("m").cast("long")
    )


def _radius_for_tag(radii: Sequence[float]) -> Column:
    """Look up a probe's radius, using its ``tag`` as an index into ``radii``."""
    return lit(list(map(float, radii)))[col("tag").cast("int")]


def sweep_bounds(
    points: DataFrame, radii: Sequence[float], thresholds: Sequence[int]
) -> DataFrame:
    """Return the cell count and the grid-based outlier bounds for every parameter combination."""
    cells = cell_sizes(cross_join_params(points, d=radii), col("d"), by=["d"])
    return compute_bounds_by_threshold(
        cells, _build_sweep_grid(points, radii, thresholds), ["d"]
    )


def sweep_outliers(
    points: DataFrame, radii: Sequence[float], thresholds: Sequence[int]
) -> DataFrame:
    """Return the exact outlier count for every parameter combination.

    The tile index is built once for all radii. Each point is used as a probe once, and its neighbors are counted only
    at the radii that its own tile cannot resolve.
    """
    param_grid = _build_sweep_grid(points, radii, thresholds)
    radii = sorted(set(radii))
    radius = _radius_for_tag(radii)
    count_limit = max(*thresholds, 0) + 1
    index = build_tile_index(xy_to_coords(points), 2, count_limit)
    probes = compute_local_knn_bounds(
        index, count_limit, radii[0] * radii[0]
    ).withColumn("id", monotonically_increasing_id())
    counts = count_within_radius(index, probes, radii, count_limit).withColumn(
        "d", radius
    )
    histogram = cross_join_params(
        count_rows(counts, "n_outliers", ["d", "found"]), m=thresholds
    )
    return sum_by_key(
        param_grid,
        histogram.filter(col("found") <= col("m")).drop("found"),
        by=["d", "m"],
    )


def evaluate_param_grid(
    points: DataFrame,
    labeled: DataFrame,
    radii: Sequence[float],
    thresholds: Sequence[int],
) -> DataFrame:
    """Score each parameter combination's outliers against ``is_bad`` on a labeled subset of the points.

    The combination with the highest F1 score is marked ``chosen``; ties go to the lowest radius, then threshold.
    """
    param_grid = _build_sweep_grid(points, radii, thresholds)
    radii = sorted(set(radii))
    radius = _radius_for_tag(radii)
    # Encode is_bad in the lowest bit of the probe id to carry the label through the search without a join.
    labeled_with_id = materialize(
        xy_to_coords(
            labeled, monotonically_increasing_id() * 2 + col("is_bad").cast("int")
        )
    )
    tags = range(len(radii))
    probes, sample = (
        cross_join_params(df, tag=tags)
        for df in (
            sort_by_z_order(labeled_with_id, 2),
            sample_for_skew(labeled_with_id),
        )
    )
    counts = count_within_radius(
        build_tile_index(xy_to_coords(points), 2),
        probes,
        radius,
        max(thresholds) + 1,
        sample,
    )
    histogram = counts.groupBy(
        radius.alias("d"), "found", (col("id") % 2 == 1).alias("is_bad")
    ).count()
    is_outlier = col("found") <= col("m")
    is_bad = col("is_bad")
    n_points = col("count")
    confusion_counts = cross_join_params(histogram, m=thresholds).select(
        "d",
        "m",
        when(is_outlier & is_bad, n_points).alias("hits"),
        when(is_outlier & ~is_bad, n_points).alias("false_alarms"),
        when(~is_outlier & is_bad, n_points).alias("misses"),
    )
    true_positives = col("hits")
    f1 = when(
        true_positives > 0,
        2 * true_positives / (2 * true_positives + col("false_alarms") + col("misses")),
    ).otherwise(0.0)
    scored = sum_by_key(param_grid, confusion_counts, by=["d", "m"]).withColumn(
        "f1", f1
    )
    ranked = top_n_per_group(
        scored, len(radii) * len(thresholds), [desc("f1"), "d", "m"]
    )
    return ranked.withColumn("chosen", col("place") == 1).drop("place")
