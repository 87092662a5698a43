"""Cosine similarity search with an inverted file (IVF) index (Sivic and Zisserman, "Video Google", 2003).

Spherical k-means partitions unit vectors into inverted lists, and a query scans only the lists with the nearest
centroids. The number of lists, their length and the cost per query all grow with the square root of the vector count.
"""

import math
from collections.abc import Iterator

import numpy as np

from outskirts.llm.tasks import lengths_to_offsets

MIN_LIST_VECTORS = 32
LISTS_PER_SQRT_N = 6
K_MEANS_ITERATIONS = 4
_ROW_BATCH_SIZE = 256
_QUERY_BATCH_SIZE = 1024
_COSINE_BATCH_SIZE = 1 << 20
_HIT_BATCH_SIZE = 1 << 19

Hits = tuple[np.ndarray, np.ndarray]


def normalize_in_place(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in place. Zero vectors are left unchanged."""
    vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[
        :, None
    ]
    return vectors


def chunk_rows(rows: np.ndarray, chunk_size: int) -> list[np.ndarray]:
    """Split into consecutive chunks of at most ``chunk_size`` rows. Always returns at least one chunk."""
    return np.split(rows, range(chunk_size, len(rows), chunk_size))


def _build_inverted_lists(
    vectors: np.ndarray, centroids: np.ndarray
) -> list[np.ndarray]:
    """Group vector indices by nearest centroid, omitting empty lists."""
    nearest = np.concatenate(
        [
            (chunk @ centroids.T).argmax(axis=1)
            for chunk in chunk_rows(vectors, _ROW_BATCH_SIZE)
        ]
    )
    lists = np.split(
        np.argsort(nearest, kind="stable"),
        lengths_to_offsets(np.bincount(nearest))[1:-1],
    )
    return [members for members in lists if len(members)]


class CosineIndex:
    """IVF index that stores each unit vector in the inverted list of its nearest centroid."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        n_lists = min(
            -(-len(vectors) // MIN_LIST_VECTORS),
            LISTS_PER_SQRT_N * math.isqrt(len(vectors)),
        )
        self.centers = vectors[
            np.random.default_rng(0).permutation(len(vectors))[:n_lists]
        ]
        self.lists = []
        for _ in range(K_MEANS_ITERATIONS if n_lists else 0):
            self.lists = _build_inverted_lists(vectors, self.centers)
            self.centers = normalize_in_place(
                np.stack([vectors[members].sum(axis=0) for members in self.lists])
            )
        self._listed = [vectors[members] for members in self.lists]

    def probed(self, queries: np.ndarray, n_probes: int) -> np.ndarray:
        """Return a (list, query) mask of the ``n_probes`` nearest lists for each nonzero query, including ties."""
        probe_mask = np.ones((len(self.lists), len(queries)), bool)
        if n_probes < len(self.lists):
            for start in range(0, len(queries), _ROW_BATCH_SIZE):
                cosines = queries[start : start + _ROW_BATCH_SIZE] @ self.centers.T
                cutoffs = np.partition(cosines, -n_probes, axis=1)[:, -n_probes, None]
                probe_mask[:, start : start + _ROW_BATCH_SIZE] = (cosines >= cutoffs).T
        return probe_mask & queries.any(axis=1)

    def _cosines(
        self, queries: np.ndarray, n_probes: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (vector indices, query indices, cosines) per list. If all are probed, scan them as one."""
        if 0 < len(self.lists) <= n_probes:
            scans = [(np.arange(len(self.vectors)), self.vectors, queries.any(axis=1))]
        else:
            scans = zip(self.lists, self._listed, self.probed(queries, n_probes))
        for members, vectors, selected in scans:
            selected = np.flatnonzero(selected)
            step = min(_QUERY_BATCH_SIZE, 1 + _COSINE_BATCH_SIZE // len(members))
            for start in range(0, len(selected), step):
                query_indices = selected[start : start + step]
                yield members, query_indices, vectors @ queries.take(
                    query_indices, axis=0
                ).T

    def search(
        self, queries: np.ndarray, min_cosines: np.ndarray, n_probes: int
    ) -> Iterator[Hits]:
        """Yield bounded batches of (query indices, vector indices) that meet the per-vector ``min_cosines``."""
        hits, n_hits = [], 0
        for members, query_indices, cosines in self._cosines(queries, n_probes):
            rows, columns = np.divmod(
                np.flatnonzero(cosines >= min_cosines[members, None]),
                len(query_indices),
            )
            hits.append((query_indices[columns], members[rows]))
            if (n_hits := n_hits + len(rows)) >= _HIT_BATCH_SIZE:
                yield tuple(map(np.concatenate, zip(*hits)))
                hits, n_hits = [], 0
        if n_hits:
            yield tuple(map(np.concatenate, zip(*hits)))
