"""Detection of dense clusters of near-duplicate vectors, whose members need no pairwise comparison.

Vectors within half the threshold angle of a cluster's centroid all match each other. The radius of nearby clusters is
reduced further, so that no member of one matches a member of another. Vectors outside the radius are left unassigned
and are compared as usual.
"""

import math
from typing import NamedTuple

import numpy as np

from outskirts.llm.pivot_index import (
    nearest_pivots,
    select_diverse_pivots,
    normalize_rows,
)

MIN_SAMPLED_MEMBERS = 3
NO_CLUSTER = -1
_SINGLE_PRECISION_MARGIN = 1e-4


class DenseClusters(NamedTuple):
    """Cluster centroids (``centers``) and the minimum cosine similarity to each that membership requires."""

    centers: np.ndarray
    min_cosines: np.ndarray

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cluster id of each unit vector, or ``NO_CLUSTER`` if it belongs to none."""
        if len(self.centers) == 0:
            return np.full(len(vectors), NO_CLUSTER, np.int32)
        nearest = nearest_pivots(vectors, self.centers, 1)[:, 0]
        return np.where(
            (vectors * self.centers[nearest]).sum(axis=1) >= self.min_cosines[nearest],
            nearest,
            NO_CLUSTER,
        )


def find_dense_clusters(sample: np.ndarray, min_cosine: float) -> DenseClusters:
    """Find the dense clusters in a sample. Missing a cluster costs time but does not lose any matches."""
    unit_vectors = normalize_rows(sample)
    max_angle = math.acos(min_cosine)
    pivots = unit_vectors[
        select_diverse_pivots(unit_vectors, len(unit_vectors), min_cosine)
    ]
    assignments = nearest_pivots(unit_vectors, pivots, 1)[:, 0]
    sums = np.zeros(pivots.shape)
    np.add.at(sums, assignments, unit_vectors)
    sizes = np.bincount(assignments)
    centers = normalize_rows(
        sums[np.argsort(-sizes, kind="stable")[: (sizes >= MIN_SAMPLED_MEMBERS).sum()]]
    )
    centers = centers[
        select_diverse_pivots(centers, len(centers), math.cos(1.25 * max_angle))
    ]
    gaps = np.full(len(centers), math.pi)
    if len(centers) > 1:
        gaps = np.arccos(
            np.clip(
                (centers * centers[nearest_pivots(centers, centers, 2)[:, 1]]).sum(
                    axis=1
                ),
                -1,
                1,
            )
        )
    return DenseClusters(
        centers,
        np.cos(np.clip(gaps - max_angle, 0, max_angle) / 2) + _SINGLE_PRECISION_MARGIN,
    )
