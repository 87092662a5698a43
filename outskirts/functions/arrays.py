"""NumPy and Arrow helpers for executor-side code.

Coordinates are matrices with one row per dimension and one column per point. A NaN in a query point excludes that
dimension from its distances.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Above this many dimensions, a matrix product is faster than accumulating one dimension at a time.
MATRIX_PRODUCT_DIMS = 12
_MAX_BUFFERED_BATCHES = 64


def to_matrix(vectors: pa.ListArray, dims: int) -> np.ndarray:
    """Convert a column of equal-length lists to a coordinate matrix."""
    return np.ascontiguousarray(vectors.flatten().to_numpy().reshape(-1, dims).T)


def from_matrix(coords: np.ndarray) -> pa.ListArray:
    """Convert a coordinate matrix to a column with one list per point."""
    offsets = np.arange(0, coords.size + 1, len(coords), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, coords.T.ravel())


def list_column(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build a list column with one flattened array per row."""
    offsets = np.cumsum([0, *(array.size for array in arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([array.ravel() for array in arrays])
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches into batches of about ``target_rows`` rows.

    A small batch may be a view that keeps a much larger one in memory, so only a few are buffered before being copied.
    """
    buffered, n_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        n_rows += batch.num_rows
        if n_rows >= target_rows:
            yield pa.concat_batches(buffered)
            buffered, n_rows = [], 0
        elif len(buffered) >= _MAX_BUFFERED_BATCHES:
            buffered = [pa.concat_batches(buffered)]
    if n_rows:
        yield pa.concat_batches(buffered)


def partition_points(coords: np.ndarray, max_size: int) -> Iterator[np.ndarray]:
    """Yield index arrays for balanced groups of up to ``max_size`` points, splitting on the highest-variance axis."""
    coords = np.nan_to_num(coords)
    stack = [np.arange(coords.shape[1])]
    while stack:
        indices = stack.pop()
        if len(indices) <= max_size:
            yield indices
            continue
        axis = coords[:, indices[:: 1 + len(indices) // 256]].std(axis=1).argmax()
        n_groups = -(-len(indices) // max_size)
        split_at = len(indices) * (n_groups // 2) // n_groups
        indices = indices[np.argpartition(coords[axis, indices], split_at)]
        stack += [indices[split_at:], indices[:split_at]]


def squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return squared distances with one row per query and one column per point, summed in dimension order."""
    sums, scratch = np.empty((2, queries.shape[1], points.shape[1]))
    nan_mask = np.isnan(queries)
    for axis, has_nan in enumerate(nan_mask.any(axis=1)):
        terms = np.subtract(
            queries[axis, :, None], points[axis], out=scratch if axis else sums
        )
        np.square(terms, out=terms)
        if has_nan:
            terms[nan_mask[axis]] = 0
        if axis:
            sums += terms
    return sums


def _approx_squared_distances(
    queries: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate ``squared_distances`` with a matrix product. Also returns a rounding error bound per query."""
    query_norms = np.square(queries).sum(axis=0)
    point_norms = np.square(points).sum(axis=0)
    approx = np.vstack(
        [-2 * queries, query_norms, np.ones_like(query_norms)]
    ).T @ np.vstack([points, np.ones_like(point_norms), point_norms])
    # In the subnormal range, rounding errors no longer shrink with the values.
    scale = query_norms + point_norms.max() + np.finfo(float).tiny
    return approx, 8 * len(queries) * np.finfo(float).eps * scale


def squared_distance_upper_bounds(points: np.ndarray) -> np.ndarray:
    """Return pairwise ``squared_distances``, or in high dimensions a tight upper bound that is much faster."""
    if len(points) <= MATRIX_PRODUCT_DIMS:
        return squared_distances(points, points)
    approx, max_error = _approx_squared_distances(points, points)
    return np.add(approx, max_error[:, None], out=approx)


def count_true(mask: np.ndarray) -> np.ndarray:
    """Count the true values in each row."""
    return mask.view(np.uint8).sum(axis=1, dtype=np.uint32)


def kth_smallest(values: np.ndarray, k: int) -> np.ndarray:
    """Return the k-th smallest value per row, or infinity if rows have fewer than k. Reorders each row in place."""
    if values.shape[1] < k:
        return np.full(len(values), np.inf)
    values.partition(k - 1, axis=1)
    return values[:, k - 1].copy()


def count_below(
    queries: np.ndarray, points: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """For each query, count the points whose squared distance is below that query's limit."""
    if len(queries) <= MATRIX_PRODUCT_DIMS or np.isnan(queries).any():
        return count_true(squared_distances(queries, points) < limits[:, None])
    approx, max_error = _approx_squared_distances(queries, points)
    counts, max_counts = (
        count_true(approx < (limits + margin)[:, None])
        for margin in (-max_error, max_error)
    )
    if (ambiguous := counts != max_counts).any():
        counts[ambiguous] = count_true(
            squared_distances(queries[:, ambiguous], points) < limits[ambiguous, None]
        )
    return counts


def box_distance_bounds(
    low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum pairwise squared distances between two sets of bounding boxes.

    The order of operations matches ``squared_distances``, so the bounds also hold under floating-point rounding.
    """
    min_sq_dist, max_sq_dist = np.zeros((2, low.shape[1], other_low.shape[1]))
    for axis in range(len(low)):
        gap_above = other_low[axis] - high[axis, :, None]
        gap_below = low[axis, :, None] - other_high[axis]
        min_sq_dist += np.square(np.fmax(np.maximum(gap_above, gap_below), 0))
        max_sq_dist += np.square(np.fmin(np.minimum(gap_above, gap_below), 0))
    return min_sq_dist, max_sq_dist
