"""Brute-force reference implementations on NumPy arrays with one point per row."""

import numpy as np


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return sum(
        (left[:, None, axis] - right[None, :, axis]) ** 2
        for axis in range(left.shape[1])
    )


def neighbor_matrix(points: np.ndarray, radius: float) -> np.ndarray:
    return (squared_distances(points, points) < radius * radius) & ~np.eye(
        len(points), dtype=bool
    )


def neighbor_counts(points: np.ndarray, radius: float) -> np.ndarray:
    return neighbor_matrix(points, radius).sum(axis=1)


def kth_neighbor_distances(points: np.ndarray, k: int) -> np.ndarray:
    """Return each point's distance to its ``k``-th nearest neighbor, excluding itself."""
    return np.sqrt(np.sort(squared_distances(points, points), axis=1)[:, k])


def connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the lowest index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def density_clusters(
    ids: np.ndarray, points: np.ndarray, radius: float, min_neighbors: int
) -> dict:
    """Map each id to its DBSCAN role and cluster id. ``ids`` must be in ascending order."""
    adjacency = neighbor_matrix(points, radius)
    is_core = adjacency.sum(axis=1) >= min_neighbors
    cluster_ids = ids[connected_components(adjacency & is_core & is_core[:, None])]
    assignments = {}
    for i, point_id in enumerate(ids):
        if is_core[i]:
            assignments[point_id] = ("core", cluster_ids[i])
        elif (adjacency[i] & is_core).any():
            assignments[point_id] = (
                "border",
                cluster_ids[adjacency[i] & is_core].min(),
            )
        else:
            assignments[point_id] = ("noise", None)
    return assignments


def peeling_rounds(
    ids: np.ndarray, points: np.ndarray, radius: float, min_neighbors: int
) -> dict:
    adjacency = neighbor_matrix(points, radius)
    remaining = np.ones(len(points), bool)
    removal_rounds = dict.fromkeys(ids)
    round_number = 1
    while (
        to_remove := remaining & (adjacency[:, remaining].sum(axis=1) < min_neighbors)
    ).any():
        removal_rounds.update(dict.fromkeys(ids[to_remove], round_number))
        remaining &= ~to_remove
        round_number += 1
    return removal_rounds


def roc_auc(scores: np.ndarray, is_positive: np.ndarray) -> float:
    margins = scores[is_positive, None] - scores[~is_positive]
    return (np.sign(margins).mean() + 1) / 2
