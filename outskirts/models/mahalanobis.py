"""Score vectors by Mahalanobis distance from their mean, which accounts for feature scale and correlation."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, count

from outskirts.functions.arrays import from_matrix, to_matrix

MERGE_GROUPS = 8


def _triangular_factor(
    batches: Iterator[pa.RecordBatch], origin: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the R factor of the input centered on ``origin``: the same Gram matrix in at most one row per dimension."""
    factor = np.empty((0, len(origin)))
    for batch in batches:
        factor = np.linalg.qr(
            np.vstack([factor, to_matrix(batch["coords"], len(origin)).T - origin]),
            mode="r",
        )
    yield pa.record_batch({"coords": from_matrix(factor.T)})


def fit_whitening(vectors: DataFrame, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and a whitening matrix that maps centered vectors to uncorrelated, unit-variance components.

    Uses a distributed QR decomposition. Forming the covariance matrix instead would square the condition
    number, so a single extreme outlier could destroy the precision of the other components.
    """
    features = [col("coords")[axis] for axis in range(dims)]
    n, *stats = vectors.agg(
        count("*"), *(array(*map(f, features)) for f in (avg, F.min, F.max))
    ).first()
    mean, low, high = np.array(stats, dtype=float)
    has_variance = high > low
    if not has_variance.any():
        return mean, np.empty((0, dims))

    schema = "coords array<double>"
    factors = (
        vectors.select("coords")
        .mapInArrow(partial(_triangular_factor, origin=mean), schema)
        .repartition(MERGE_GROUPS)
        .mapInArrow(partial(_triangular_factor, origin=np.zeros(dims)), schema)
    )
    factor = to_matrix(factors.toArrow()["coords"].combine_chunks(), dims)[
        has_variance
    ].T / np.sqrt(n)
    std = np.linalg.norm(factor, axis=0)
    _, singular_values, components = np.linalg.svd(factor / std, full_matrices=False)
    # As in a pseudo-inverse, drop components whose singular value is within the rounding error of the input.
    rounding_error = np.finfo(float).eps * (1 + np.abs(mean[has_variance]) / std)
    is_significant = singular_values > 1000 * np.abs(components) @ rounding_error
    whitening = np.zeros((is_significant.sum(), dims))
    whitening[:, has_variance] = (
        components[is_significant] / singular_values[is_significant, None] / std
    )
    return mean, whitening


def mahalanobis_scores(vectors: DataFrame, dims: int) -> DataFrame:
    """Return the squared Mahalanobis distance of each ``id`` as ``score``, using the population covariance."""
    mean, whitening = fit_whitening(vectors, dims)

    @arrow_udf("double")
    def score(coords: pa.Array) -> pa.Array:
        return pa.array(
            np.square(whitening @ (to_matrix(coords, dims) - mean[:, None])).sum(axis=0)
        )

    return vectors.select("id", score("coords").alias("score"))
