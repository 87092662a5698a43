"""Outlier scores based on k-nearest-neighbor (kNN) search, which needs no radius.

Points are rows of ``id`` and ``coords`` in any number of dimensions; ``tiles.xy_to_coords`` converts ``x`` and ``y``.
Ids must be unique unless a function says otherwise.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    log2,
    nullif,
    sqrt,
    when,
)

from outskirts.functions.aggregates import total
from outskirts.operators.frames import sum_by_key, top_n_per_group, repeat_rows
from outskirts.operators.tile_joins import (
    compute_greedy_knn_bounds,
    compute_local_knn_bounds,
    find_all_knn_candidates,
    find_knn_candidates,
)
from outskirts.operators.tiles import TileIndex, sort_by_z_order, build_tile_index
from outskirts.sources.scratch import materialize
from outskirts.validation import require_integer

# Added to every mean reachability distance, so that points whose neighbors all coincide have a finite density.
MIN_REACHABILITY_DISTANCE = 1e-10
_INITIAL_CANDIDATE_FACTOR = 3
_CANDIDATE_GROWTH_FACTOR = 4


def _coord_columns(dims: int) -> dict[str, Column]:
    """Return the coordinates as separate columns, which Spark groups and sorts much faster than an array."""
    return {f"axis_{axis}": col("coords")[axis] for axis in range(dims)}


def compute_ranked_distances(
    index: TileIndex, probes: DataFrame, ranks: dict[str, int], stretch: float = 1.0
) -> DataFrame:
    """Return each probe's squared distance to its neighbor at each named rank, or infinity. Probes must be in the index."""
    k = max(ranks.values()) + 1
    return _select_distances_at_ranks(
        find_knn_candidates(index, probes, k, with_ties=False, stretch=stretch), ranks
    )


def _select_distances_at_ranks(
    candidates: DataFrame, ranks: dict[str, int]
) -> DataFrame:
    distance = col("squared_distance")

    def distance_at_rank(rank: int) -> Column:
        # A bound row (null other_id) represents all points at that distance that the search did not return.
        is_at_or_past_rank = (col("place") > rank) | col("other_id").isNull()
        return F.min(when(is_at_or_past_rank, distance))

    nearest = top_n_per_group(candidates, max(ranks.values()) + 1, [distance], ["id"])
    return nearest.groupBy("id", "tag").agg(
        *(distance_at_rank(rank).alias(name) for name, rank in ranks.items())
    )


def compute_knn_distances(
    points: DataFrame, dims: int, stretch: float = 1.0, **ranks: int
) -> DataFrame:
    """Return each point's distance to its n-th nearest neighbor for each ``name=n``, or null if there are too few.

    A ``stretch`` above 1 makes the search cheaper but approximate: the distance at the highest rank may be
    overestimated by up to that factor. It is never underestimated.
    """
    for name, rank in ranks.items():
        require_integer(name, rank, at_least=1)
    k = max(ranks.values()) + 1
    index = build_tile_index(points, dims, k)
    squared_distances = _select_distances_at_ranks(
        find_all_knn_candidates(index, k, with_ties=False, stretch=stretch), ranks
    )
    return squared_distances.select(
        "id", *(nullif(sqrt(name), lit(math.inf)).alias(name) for name in ranks)
    )


def _find_top_scores(
    index: TileIndex, rank: int, min_count: int, all_from: float = math.inf
) -> DataFrame:
    """Return ``id``, ``copies`` and ``score`` for at least the top ``min_count`` points and all scoring ``all_from`` or more.

    The score is the squared distance to the neighbor at ``rank``. Only the points with the largest tile-local
    upper bounds are searched. The candidate set is expanded if too few of their exact scores reach the cutoff.
    """
    bounds = materialize(compute_local_knn_bounds(index, rank + 1))
    # Four buckets per power of two, so at most a few thousand rows are collected to the driver.
    histogram = bounds.groupBy(floor(4 * log2("bound"))).agg(F.min("bound"), count("*"))
    remaining_buckets = sorted(
        (min_bound, size) for _, min_bound, size in histogram.collect()
    )
    n_candidates = 0
    target_candidates = min_count * _INITIAL_CANDIDATE_FACTOR
    cutoff = all_from
    while True:
        while remaining_buckets and n_candidates < target_candidates:
            min_bound, size = remaining_buckets.pop()
            cutoff = min(cutoff, min_bound)
            n_candidates = n_candidates + size
        probes = (
            bounds.filter(col("bound") >= cutoff)
            .groupBy("id", "coords")
            .agg(F.min("bound").alias("bound"), count("*").alias("tag"))
        )
        scores = compute_ranked_distances(
            index, sort_by_z_order(probes, index.dims), {"score": rank}
        )
        top_scores = materialize(
            scores.filter(col("score") >= cutoff).withColumnRenamed("tag", "copies")
        )
        if (
            not remaining_buckets
            or top_scores.agg(total("copies")).first()[0] >= min_count
        ):
            return top_scores
        target_candidates = n_candidates * _CANDIDATE_GROWTH_FACTOR


def find_top_knn_outliers(
    points: DataFrame, dims: int, rank: int, limit: int
) -> DataFrame:
    """Return the ``limit`` points farthest from their ``rank``-th nearest neighbor: ``place``, ``id``, ``distance``.

    Ties go to the lowest id. Duplicate rows may share an id and are ranked consecutively.
    """
    require_integer("rank", rank, at_least=1)
    order = [desc("score"), "id"]
    scores = _find_top_scores(build_tile_index(points, dims, rank + 1), rank, limit)
    top_scores = top_n_per_group(scores.filter(col("score") < math.inf), limit, order)
    expanded = repeat_rows(
        top_scores.withColumn("copies", least("copies", lit(limit))), "copies"
    )
    return top_n_per_group(expanded, limit, order).select(
        "place", "id", sqrt("score").alias("distance")
    )


def find_min_radius(
    points: DataFrame,
    dims: int,
    min_neighbors: int,
    share: Fraction,
    per_unit: int = 1000,
    steps: int = 1000,
) -> DataFrame:
    """Find the smallest radius ``d`` at which the fraction of outliers is at most ``share``.

    The candidates are 1, 2, ... ``steps`` divided by ``per_unit``. If none qualifies, ``reached`` is false and
    ``d`` is the largest. A point is an outlier at every radius up to the distance to its ``min_neighbors``-th
    neighbor, so one search evaluates all candidates. Duplicate rows may share an id.
    """
    require_integer("min_neighbors", min_neighbors, at_least=1)
    index = build_tile_index(points, dims, min_neighbors + 1)
    n_points = index.n_points
    max_outliers = math.floor(share * n_points)

    def is_outlier_at(step: Column) -> Column:
        return col("score") >= (step / per_unit) * (step / per_unit)

    nearest_step = F.round(least(sqrt("score") * per_unit, lit(steps))).cast("long")
    scores = _find_top_scores(
        index,
        min_neighbors,
        max_outliers + 1,
        all_from=(steps / per_unit) * (steps / per_unit),
    )
    last_outlier_steps = scores.select(
        when(is_outlier_at(nearest_step), nearest_step)
        .otherwise(nearest_step - 1)
        .alias("step"),
        "copies",
    )
    # Counts at small steps omit the points that were not searched, but they still exceed max_outliers.
    candidates = sum_by_key(
        last_outlier_steps,
        points.sparkSession.range(1, steps + 1, 1, 1).toDF("step"),
        by=["step"],
    )
    outlier_counts = candidates.withColumn(
        "n_outliers", F.sum("copies").over(Window.orderBy(desc("step")))
    )
    meets_target = col("n_outliers") <= max_outliers
    return (
        outlier_counts.filter(
            (col("step") >= 1) & (meets_target | (col("step") == steps))
        )
        .orderBy("step")
        .limit(1)
        .select(
            (col("step") / per_unit).alias("d"),
            meets_target.alias("reached"),
            lit(n_points).cast("long").alias("n_points"),
            "n_outliers",
        )
    )


def find_nearest_point(probes: DataFrame, points: DataFrame, dims: int) -> DataFrame:
    """Return each probe's nearest point (``other_id``, lowest on ties) and ``distance``; null if ``points`` is empty."""
    axes = _coord_columns(dims)
    distinct_points = (
        points.withColumns(axes).groupBy(*axes).agg(F.min("id").alias("id"))
    )
    index = build_tile_index(distinct_points.withColumn("coords", array(*axes)), dims)
    if index.upper_levels:
        # Upper-level bounding boxes are too large to give a useful initial bound.
        probes = materialize(
            probes.join(
                compute_greedy_knn_bounds(index, sort_by_z_order(probes, dims)), "id"
            )
        )
    else:
        probes = probes.withColumn("bound", lit(math.inf))
    candidates = find_knn_candidates(
        index, sort_by_z_order(probes, dims), 1, with_ties=True
    )
    nearest = top_n_per_group(
        candidates, 1, ["squared_distance", asc_nulls_last("other_id")], ["id"]
    )
    distance = when(col("other_id").isNotNull(), sqrt("squared_distance"))
    return nearest.select("id", "other_id", distance.alias("distance"))


def local_outlier_factors(points: DataFrame, dims: int, k: int) -> DataFrame:
    """Compute each point's local outlier ``factor``: the density of its ``k`` nearest neighbors relative to its own.

    See Breunig et al., "LOF: Identifying Density-Based Local Outliers", SIGMOD 2000. Ties between neighbors go
    to the lowest id. With ``k`` points or fewer the result is empty.
    """
    require_integer("k", k, at_least=1)
    # Duplicates beyond the first k + 1 at a position are never selected as neighbors and have a factor of exactly 1.
    axes = _coord_columns(dims)
    index = build_tile_index(
        top_n_per_group(points.withColumns(axes), k + 1, ["id"], list(axes)),
        dims,
        k + 1,
    )
    candidates = find_all_knn_candidates(index, k + 1, with_ties=True)
    non_self_pairs = candidates.filter(col("other_id") != col("id"))
    edges = materialize(
        top_n_per_group(non_self_pairs, k, ["squared_distance", "other_id"], ["id"])
    )

    k_distances = (
        edges.filter(col("place") == k)
        .select("id", "squared_distance")
        .toDF("other_id", "squared_range")
    )
    mean_reachability = materialize(
        edges.join(k_distances, "other_id")
        .groupBy("id")
        .agg(
            (
                MIN_REACHABILITY_DISTANCE
                + avg(sqrt(greatest("squared_range", "squared_distance")))
            ).alias("reach")
        )
    )
    densities = (
        edges.join(mean_reachability.toDF("other_id", "other_reach"), "other_id")
        .groupBy("id")
        .agg(avg(1 / col("other_reach")).alias("density_around"))
        .join(mean_reachability, "id")
    )
    factor = coalesce(col("reach") * col("density_around"), lit(1.0))
    has_enough_points = lit(index.n_points > k)
    return (
        points.filter(has_enough_points)
        .join(densities, "id", "left")
        .select("id", factor.alias("factor"))
    )
