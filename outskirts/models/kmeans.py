"""Score vectors by their distance to the nearest k-means center."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    sqrt,
    xxhash64,
)

from outskirts.functions.arrays import squared_distances, to_matrix
from outskirts.sources.scratch import materialize
from outskirts.validation import require_integer

SEED_SAMPLE_PER_CLUSTER = 32


def _seed_centers(
    vectors: DataFrame, dims: int, clusters: int, seed: int
) -> np.ndarray:
    """Choose initial centers from a small sample, greedily minimizing its sum of squared distances."""
    sample_df = vectors.orderBy(xxhash64("id", lit(seed))).limit(
        SEED_SAMPLE_PER_CLUSTER * clusters
    )
    sample = to_matrix(sample_df.toArrow()["coords"].combine_chunks(), dims)
    sq_distances = squared_distances(sample, sample)
    center_indices = []
    min_sq_distances = np.full(len(sq_distances), np.inf)
    while len(center_indices) < min(clusters, len(sq_distances)):
        costs = np.minimum(sq_distances, min_sq_distances).sum(axis=1)
        costs[center_indices] = np.inf
        center_indices.append(costs.argmin())
        min_sq_distances = np.minimum(
            min_sq_distances, sq_distances[center_indices[-1]]
        )
    return sample[:, center_indices]


def _nearest_center(centers: np.ndarray) -> Column:
    def sq_distance_sql(center: list[float]) -> str:
        return " + ".join(
            f"power(coords[{axis}] - ({value!r}D), 2)"
            for axis, value in enumerate(center)
        )

    structs = [
        f"struct({sq_distance_sql(center)} AS gap, {n}L AS n)"
        for n, center in enumerate(centers.T.tolist())
    ]
    return expr(f"array_min(array({', '.join(structs)})).n" if structs else "0L")


def _assign_clusters(
    vectors: DataFrame, centers: np.ndarray, means: np.ndarray
) -> DataFrame:
    cluster_mean = get(
        lit(means.T.tolist()).cast("array<array<double>>"),
        col("cluster_no").cast("int"),
    )
    deltas = [col("coords")[axis] - cluster_mean[axis] for axis in range(len(means))]
    distance = sqrt(sum(delta * delta for delta in deltas))
    return vectors.withColumn("cluster_no", _nearest_center(centers)).withColumn(
        "distance", distance
    )


def kmeans_scores(
    vectors: DataFrame,
    dims: int,
    clusters: int,
    tolerance: float = 0.005,
    seed: int = 0,
) -> DataFrame:
    """Return the ``cluster_no`` of each ``id`` and its ``distance`` to that cluster's mean.

    Lloyd's algorithm runs until the fraction of vectors closer to another cluster's mean is at most ``tolerance``.
    No cluster is left empty; with fewer distinct vectors than ``clusters``, each gets its own cluster.
    """
    require_integer("clusters", clusters, at_least=1)
    vectors = materialize(vectors)
    centers = _seed_centers(vectors, dims, clusters, seed)
    prev_centers = None
    vector_sum = array(*(F.sum(col("coords")[axis]) for axis in range(dims)))
    while True:
        transitions = (
            vectors.select(
                "coords",
                _nearest_center(centers).alias("now"),
                _nearest_center(
                    centers if prev_centers is None else prev_centers
                ).alias("before"),
            )
            .groupBy("now", "before")
            .agg(count("*").alias("n"), vector_sum.alias("sums"))
            .collect()
        )
        sizes = np.zeros(centers.shape[1])
        sums = np.zeros_like(centers)
        for row in transitions:
            sizes[row.now] += row.n
            sums[:, row.now] += row.sums
        n_reassigned = sum(row.n for row in transitions if row.now != row.before)
        if prev_centers is not None and n_reassigned <= tolerance * sizes.sum():
            return _assign_clusters(vectors, prev_centers, centers).select(
                "id", "cluster_no", "distance"
            )
        if sizes.all():
            centers, prev_centers = sums / sizes, centers
            continue
        # Reinitialize an empty cluster at the vector farthest from its center, or drop it if all distances are zero.
        farthest = (
            _assign_clusters(vectors, centers, centers)
            .orderBy(desc("distance"), "id")
            .first()
        )
        centers = np.delete(centers, sizes.argmin(), axis=1)
        prev_centers = None
        if farthest.distance > 0:
            centers = np.column_stack([centers, farthest.coords])
