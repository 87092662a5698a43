"""Exact neighbor counts in high dimensions, where bounding-box pruning is ineffective.

By the triangle inequality, two vectors are at least as far apart as their distances to any third point differ. Vectors
are therefore partitioned into shells around the origin, and a probe is only replicated to its own shell and the two
adjacent ones. A shell's vectors and probes are compared in large blocks, so that replication costs little relative to
the computation. Within a task, distances to a few more pivots prune whole tiles, and a probe stops early once it has
enough neighbors. In the worst case, a true outlier that no pivot separates is compared with every vector in three shells.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from outskirts.functions.arrays import partition_points, count_below, to_matrix
from outskirts.operators.frames import union_by_name
from outskirts.operators.skew import lookup_join
from outskirts.sources.scratch import materialize

BLOCK_VALUES = 1 << 21
TILE_VECTORS = 512
FAR_PIVOTS = 3
_PROBE_BATCH_SIZE = 2048
# Relative tolerance, well above the floating-point error of a distance.
_ROUNDING_TOLERANCE = 1e-12
# Beyond this index, rounding error could exceed the shells' margin, so all remaining vectors share one shell.
_MAX_SHELL = 1e6


def _pivot_distances(probes: np.ndarray, points: np.ndarray) -> list[np.ndarray]:
    """Return the probe and point distances to each pivot: the points' median, then a few chosen farthest-first."""
    combined = np.hstack([probes, points])
    n_probes = probes.shape[1]
    pivot, distances = np.median(points, axis=1), []
    for _ in range(1 + FAR_PIVOTS):
        distances.append(np.linalg.norm(combined - pivot[:, None], axis=0))
        pivot = points[:, np.min(distances, axis=0)[n_probes:].argmax()]
    return np.split(np.array(distances), [n_probes], axis=1)


def iter_candidate_tiles(
    probes: np.ndarray, points: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield tiles of points with similar pivot distances, each with a mask of the probes that may be within the radius."""
    probe_distances, point_distances = _pivot_distances(probes, points)
    for tile in partition_points(point_distances, TILE_VECTORS):
        low = point_distances[:, tile].min(axis=1, keepdims=True)
        high = point_distances[:, tile].max(axis=1, keepdims=True)
        lower_bounds = np.maximum(
            low - probe_distances, probe_distances - high
        ) - _ROUNDING_TOLERANCE * (probe_distances + high)
        yield tile, ~(lower_bounds > radius).any(axis=0)


def _count_block(
    probes: np.ndarray, points: np.ndarray, radius: float, enough: int
) -> np.ndarray:
    counts = np.zeros(probes.shape[1], np.int64)
    for tile, candidate_mask in (
        iter_candidate_tiles(probes, points, radius) if points.size else ()
    ):
        active_probes = np.flatnonzero(candidate_mask & (counts < enough))
        for start in range(0, len(active_probes), _PROBE_BATCH_SIZE):
            batch = active_probes[start : start + _PROBE_BATCH_SIZE]
            counts[batch] += count_below(
                probes[:, batch], points[:, tile], np.full(len(batch), radius * radius)
            )
    return counts


def count_in_shells(
    probes: DataFrame, vectors: DataFrame, dims: int, radius: float, enough: int
) -> DataFrame:
    """Count the vectors closer than the radius to each probe ``id`` as ``found``. Counts below ``enough`` are exact."""

    def count_neighbors(block: pa.Table) -> pa.Table:
        probe_mask = block["is_probe"].to_numpy()
        coords = to_matrix(block["coords"].combine_chunks(), dims)
        counts = _count_block(
            coords[:, probe_mask], coords[:, ~probe_mask], radius, enough
        )
        return pa.table({"id": block["id"].filter(probe_mask), "found": counts})

    norm = sqrt(aggregate("coords", lit(0.0), lambda acc, x: acc + x * x))
    shell = floor(
        least(norm / (radius * (1 + _ROUNDING_TOLERANCE * _MAX_SHELL)), lit(_MAX_SHELL))
    )
    is_probe = col("is_probe")
    rows_per_block = max(1, BLOCK_VALUES // dims)
    combined = union_by_name(
        probes.select(
            "id", "coords", explode(sequence(shell - 1, shell + 1)).alias("shell")
        ),
        vectors.select(
            "id", "coords", shell.alias("shell"), lit(False).alias("is_probe")
        ),
    ).fillna(True, ["is_probe"])
    side_conditions = {"probe_block": is_probe, "vector_block": ~is_probe}
    block_count_aggs = [
        ceil(count_if(is_on_side) / rows_per_block).alias(name)
        for name, is_on_side in side_conditions.items()
    ]
    probed_shells = materialize(
        combined.groupBy("shell").agg(*block_count_aggs).filter(col("probe_block") > 0)
    )
    blocks = lookup_join(combined, probed_shells, ["shell"])
    for name, is_on_side in side_conditions.items():
        n_blocks = greatest(name, lit(1))
        block_ids = when(is_on_side, array(pmod(xxhash64("id"), n_blocks))).otherwise(
            sequence(lit(0), n_blocks - 1)
        )
        blocks = blocks.withColumn(name, explode(block_ids))
    partial_counts = blocks.groupBy("shell", *side_conditions).applyInArrow(
        count_neighbors, "id bigint, found bigint"
    )
    return partial_counts.groupBy("id").agg(F.sum("found").alias("found"))
