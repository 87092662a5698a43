"""Exact neighbor counts for rows with a unique ``id`` and ``coords``, in any number of dimensions.

Two rows are neighbors if their squared Euclidean distance, summed in dimension order, is below the squared radius.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    forall,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    transform,
    when,
)

from outskirts.functions.geometry import COORDINATE_LIMIT, in_range
from outskirts.operators.frames import cross_join_params, add_running_total
from outskirts.operators.shells import count_in_shells
from outskirts.operators.skew import sample_for_skew
from outskirts.operators.tile_joins import compute_local_knn_bounds, count_within_radius
from outskirts.operators.tiles import (
    TileIndex,
    sort_by_z_order,
    build_tile_index,
    explode_tiles,
)
from outskirts.sources.scratch import materialize
from outskirts.validation import require_integer, require_radius

# Above this many dimensions, bounding boxes prune little, so larger tiles are used for the matrix products.
HIGH_DIMS_THRESHOLD = 16
HIGH_DIMS_TILE_POINTS = 1024
PREFILTER_GROWTH_FACTOR = 8


def vector_validation_error(
    coords: Column, dims: int, limit: float = COORDINATE_LIMIT
) -> Column:
    """Return an error code, or null if the array is a vector of ``dims`` numbers below ``limit`` in magnitude."""
    return (
        when(coords.isNull(), "missing")
        .when(array_size(coords) != dims, "wrong_length")
        .when(~forall(coords, lambda value: in_range(value, limit)), "unusable_element")
    )


def filter_valid_vectors(
    df: DataFrame, key: str, column: str, dims: int, limit: float = COORDINATE_LIMIT
) -> DataFrame:
    """Return the rows without a ``vector_validation_error``, as ``id`` and ``coords`` cast to doubles."""
    coords = col(column).cast("array<double>")
    return (
        df.filter(vector_validation_error(coords, dims, limit).isNull())
        .select(key, coords)
        .toDF("id", "coords")
    )


def _build_counting_index(vectors: DataFrame, dims: int) -> TileIndex:
    return build_tile_index(
        vectors, dims, HIGH_DIMS_TILE_POINTS if dims > HIGH_DIMS_THRESHOLD else 1
    )


def _find_below_min_neighbors(
    vectors: DataFrame, index: TileIndex, radius: float, min_neighbors: int
) -> DataFrame:
    """Return ``id``, ``coords`` and ``neighbors`` for the indexed vectors with fewer than ``min_neighbors`` neighbors.

    Most vectors are ruled out within their own tile. Box pruning is ineffective in high dimensions, so there the rest
    are counted in shells: first against growing samples, and against all vectors only if still below the threshold.
    """
    require_radius(radius)
    require_integer("number of neighbors", min_neighbors)

    def filter_below_min(probes: DataFrame, counts: DataFrame) -> DataFrame:
        below_min = counts.select("id", (col("found") - 1).alias("neighbors")).filter(
            col("neighbors") < min_neighbors
        )
        return probes.select("id", "coords").join(below_min, "id")

    probes = materialize(
        compute_local_knn_bounds(
            index, max(min_neighbors, 0) + 1, at_least=radius * radius
        )
    )
    if index.dims <= HIGH_DIMS_THRESHOLD:
        return filter_below_min(
            probes, count_within_radius(index, probes, radius, enough=min_neighbors + 1)
        )
    sample_modulus = index.tiles.count() // PREFILTER_GROWTH_FACTOR
    while sample_modulus > 1:
        sample = vectors.filter(pmod(F.hash("id"), sample_modulus) == 0)
        probes = materialize(
            filter_below_min(
                probes,
                count_in_shells(probes, sample, index.dims, radius, min_neighbors + 1),
            )
        )
        sample_modulus //= PREFILTER_GROWTH_FACTOR
    return filter_below_min(
        probes, count_in_shells(probes, vectors, index.dims, radius, min_neighbors + 1)
    )


def find_vector_outliers(
    vectors: DataFrame, dims: int, radius: float, min_neighbors: int
) -> DataFrame:
    """Return ``id`` and ``neighbors`` for the vectors with fewer than ``min_neighbors`` neighbors."""
    return _find_below_min_neighbors(
        vectors, _build_counting_index(vectors, dims), radius, min_neighbors
    ).drop("coords")


def count_vector_neighbors(
    vectors: DataFrame, dims: int, radius: float, cap: int
) -> DataFrame:
    """Return every vector's ``id`` and its ``neighbors`` count, capped at ``cap``."""
    below_cap = find_vector_outliers(vectors, dims, radius, cap)
    return vectors.select("id").join(below_cap, "id", "left").fillna(cap, ["neighbors"])


def explain_outliers(
    vectors: DataFrame, dims: int, radius: float, min_neighbors: int
) -> DataFrame:
    """For each outlier and each dimension ``left_out`` (1-based), flag whether omitting it makes the vector an inlier.

    ``neighbors`` is the count without that dimension, capped at ``min_neighbors + 1``.
    """
    index = _build_counting_index(vectors, dims)
    outliers = sort_by_z_order(
        materialize(_find_below_min_neighbors(vectors, index, radius, min_neighbors)),
        dims,
    )
    masked = transform(
        "coords",
        lambda value, axis: when(axis + 1 == col("tag"), math.nan).otherwise(value),
    )
    # Group probes by the omitted dimension, so that each pack stays compact in the remaining dimensions.
    replicated = cross_join_params(
        outliers.withColumn("row", monotonically_increasing_id()),
        tag=range(1, dims + 1),
    )
    probes = replicated.sortWithinPartitions("tag", "row").withColumn("coords", masked)
    neighbors = least(col("found") - 1, lit(min_neighbors + 1))
    return count_within_radius(index, probes, radius, enough=min_neighbors + 2).select(
        "id",
        col("tag").alias("left_out"),
        neighbors.alias("neighbors"),
        (neighbors >= min_neighbors).alias("explains"),
    )


def count_known_neighbors(
    probes: DataFrame, known: DataFrame, dims: int, radius: float, cap: int
) -> DataFrame:
    """Count each probe's ``neighbors`` among the known points, capped at ``cap``. Handles skew on both sides."""
    require_radius(radius)
    counts = count_within_radius(
        _build_counting_index(known, dims),
        sort_by_z_order(probes, dims),
        radius,
        cap,
        sample_for_skew(probes),
    )
    return counts.select("id", least("found", lit(cap)).alias("neighbors"))


def neighbor_count_distribution(
    vectors: DataFrame, dims: int, radius: float
) -> DataFrame:
    """Return the histogram (``n_points``) and cumulative histogram (``n_at_most``) of uncapped ``neighbors`` counts."""
    require_radius(radius)
    index = _build_counting_index(vectors, dims)
    counts = count_within_radius(
        index, explode_tiles(index).withColumnRenamed("copies", "tag"), radius
    )
    histogram = counts.groupBy((col("found") - 1).alias("neighbors")).agg(
        F.sum("tag").alias("n_points")
    )
    return add_running_total(histogram, "neighbors", "n_points", "n_at_most")
