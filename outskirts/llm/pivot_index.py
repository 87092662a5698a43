"""Permutation-based index for approximate similarity search (Amato and Savino, 2008; Tellez et al., 2013).

A vector's signature is its nearest pivots, ordered by distance, so similar vectors have similar signatures. Each vector
is added to the posting lists of its first few pivots. Two vectors in the same posting list become a candidate pair if
their full signatures share enough pivots.

Real embeddings often share a dominant direction, and the pivots closest to it would be close to every vector. To avoid
this, vectors and pivots are mean-centered and normalized before they are compared.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

SIGNATURE_PIVOTS = 24
MAX_SIGNATURE_PIVOTS = 128
# Isotropic data needs about this many posting lists per vector, and this many pivots per sqrt(number of vectors).
TYPICAL_LISTS_PER_VECTOR = 6
PIVOTS_PER_SQRT_N = 8
TUNING_VECTORS = 2000
MIN_TUNING_VECTORS = 200
# Extra vectors to sample, as replacements for candidates that are too close to an existing pivot.
SPARE_VECTORS = 2000
_SCORE_BATCH_SIZE = 1 << 19
_CANDIDATE_BATCH_SIZE = 512
_COSINE_STEPS = 1 << 24


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row and cast to float32. Rows without a direction all map to the same unit vector."""
    with np.errstate(invalid="ignore"):
        scaled = np.nan_to_num(
            vectors / np.abs(vectors).max(axis=1, keepdims=True), nan=1.0
        )
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each unit vector's ``k`` nearest pivots, nearest first. Ties go to the lower index."""
    k = min(k, len(pivots))
    batch_size = 1 + _SCORE_BATCH_SIZE // len(pivots)
    nearest = np.empty((len(vectors), k), np.int32)
    for start in range(0, len(vectors), batch_size):
        distances = (
            vectors[start : start + batch_size] * -_COSINE_STEPS @ pivots.T
        ).astype(np.int64)
        sort_keys = np.partition(
            distances << 32 | np.arange(len(pivots)), k - 1, axis=1
        )[:, :k]
        nearest[start : start + batch_size] = np.sort(sort_keys, axis=1) & 0xFFFFFFFF
    return nearest


def count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of left and right signatures."""
    pivots, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(inverse.reshape(-1, left.shape[1]), [len(left)])
    membership = np.zeros((len(pivots), len(right)), np.uint8)
    membership[right, np.arange(len(right))[:, None]] = 1
    shared_counts = np.zeros((len(left), len(right)), np.uint8)
    for pivot_ids in left.T:
        shared_counts += membership[pivot_ids]
    return shared_counts


class PivotIndex(NamedTuple):
    """Pivots, stored as unit directions from ``center``, and the search parameters.

    ``width`` is the signature length, ``listed`` is the number of posting lists per vector, and ``min_shared`` is the
    number of pivots a candidate pair must share.
    """

    center: np.ndarray
    pivots: np.ndarray
    width: int
    listed: int
    min_shared: int

    def describe(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute the signature of each unit vector."""
        return nearest_pivots(
            normalize_rows(unit_vectors - self.center), self.pivots, self.width
        )


def select_diverse_pivots(
    candidates: np.ndarray, count: int, max_cosine: float
) -> np.ndarray:
    """Return the indices of the first ``count`` mutually dissimilar candidates, so near-duplicates yield one pivot."""
    selected: list[int] = []
    for start in range(0, len(candidates), _CANDIDATE_BATCH_SIZE):
        batch = candidates[start : start + _CANDIDATE_BATCH_SIZE]
        eligible = (batch @ candidates[selected].T < max_cosine).all(axis=1)
        dissimilar = batch @ batch.T < max_cosine
        for i in range(len(batch)):
            if eligible[i]:
                selected.append(start + i)
                eligible &= dissimilar[i]
        if len(selected) >= count:
            break
    return np.array(selected[:count], np.int64)


def _synthesize_borderline_neighbors(
    offsets: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Generate a neighbor right at the ``min_cosine`` threshold for each unit vector.

    Takes each vector's offset from the center, and returns the direction to a neighbor equally far from the center.
    """
    rng = np.random.default_rng(0)
    directions = normalize_rows(offsets)
    tangents = (
        rng.permutation(directions)
        - rng.permutation(directions)
        + rng.normal(0, 1e-4, offsets.shape)
    )
    tangents -= directions * (tangents * directions).sum(axis=1, keepdims=True)
    squared_norms = np.maximum((offsets * offsets).sum(axis=1, keepdims=True), 1e-12)
    cosine = np.maximum(1 - (1 - min_cosine) / squared_norms, -1)
    return cosine * directions + np.sqrt(1 - cosine**2) * normalize_rows(tangents)


def _tune_index(
    index: PivotIndex, tuning_vectors: np.ndarray, min_cosine: float, recall: float
) -> PivotIndex:
    offsets = (
        np.resize(tuning_vectors, (TUNING_VECTORS, tuning_vectors.shape[1]))
        - index.center
    )
    pair_sides = normalize_rows(offsets), _synthesize_borderline_neighbors(
        offsets, min_cosine
    )
    left, right = (
        nearest_pivots(side, index.pivots, MAX_SIGNATURE_PIVOTS) for side in pair_sides
    )
    pair_ids, left_ranks, right_ranks = np.nonzero(
        left[:, :, None] == right[:, None, :]
    )

    def count_shared(width: int) -> np.ndarray:
        return np.bincount(
            pair_ids[np.maximum(left_ranks, right_ranks) < width],
            minlength=TUNING_VECTORS,
        )

    sizes = range(1, left.shape[1] + 1)
    n_lists = next(
        (size for size in sizes if (count_shared(size) > 0).mean() >= recall), sizes[-1]
    )
    width = min(max(SIGNATURE_PIVOTS, 2 * n_lists), sizes[-1])
    shared_counts = count_shared(width) * (count_shared(n_lists) > 0)
    min_shared = max(
        (size for size in sizes if (shared_counts >= size).mean() >= recall), default=1
    )
    return index._replace(width=width, listed=n_lists, min_shared=min_shared)


def fit_index(
    sample: np.ndarray, n_pivots: int, min_cosine: float, recall: float
) -> PivotIndex:
    """Select pivots from a shuffled sample and find the cheapest parameters that reach ``recall`` on borderline pairs.

    Any vectors with pairwise similarity below ``min_cosine`` can be pivots, so pivots follow the data distribution.
    Pairs right at ``min_cosine`` are the hardest to find, and their recall is measured on vectors held out before pivot
    selection. With fewer than ``MIN_TUNING_VECTORS`` distinct held-out vectors, tuning is skipped: each vector is
    indexed under every pivot in its signature, and one shared pivot is enough.
    """
    candidates, holdout = np.split(
        normalize_rows(sample), [len(sample) - min(TUNING_VECTORS, len(sample) // 2)]
    )
    if len(holdout) == 0 or sample.shape[1] == 1:
        n_pivots = 1
    pivots = candidates[select_diverse_pivots(candidates, n_pivots, min_cosine)]
    center = pivots.mean(axis=0)
    width = min(SIGNATURE_PIVOTS, len(pivots))
    index = PivotIndex(center, normalize_rows(pivots - center), width, width, 1)
    # Drop held-out vectors that are near-duplicates of a pivot or of each other, as they would inflate measured recall.
    holdout = holdout[
        (holdout * pivots[nearest_pivots(holdout, pivots, 1)[:, 0]]).sum(axis=1)
        < min_cosine
    ]
    holdout = holdout[select_diverse_pivots(holdout, TUNING_VECTORS, min_cosine)]
    return (
        index
        if len(holdout) < MIN_TUNING_VECTORS
        else _tune_index(index, holdout, min_cosine, recall)
    )


def plan_index(
    draw_sample: Callable[[int], np.ndarray],
    n_vectors: int,
    min_cosine: float,
    recall: float,
    max_pivots: int,
) -> tuple[PivotIndex, np.ndarray]:
    """Fit an index whose pivot count balances signature cost against search cost, and return it with its sample.

    ``draw_sample`` returns a shuffled sample of the requested size. If vectors turn out to need many posting lists, the
    index is refit with proportionally more pivots.
    """
    pivot_limit = max(1, min(max_pivots, n_vectors // 2))

    def fit(n_pivots: int) -> tuple[PivotIndex, np.ndarray]:
        sample = draw_sample(n_pivots + SPARE_VECTORS + TUNING_VECTORS)
        return fit_index(sample, n_pivots, min_cosine, recall), sample

    initial_pivots = min(pivot_limit, PIVOTS_PER_SQRT_N * math.isqrt(n_vectors))
    index, sample = fit(initial_pivots)
    target_pivots = min(
        pivot_limit, initial_pivots * index.listed // TYPICAL_LISTS_PER_VECTOR
    )
    return (
        fit(target_pivots) if target_pivots >= 2 * initial_pivots else (index, sample)
    )
