"""Isolation forest anomaly scoring (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, lit, pmod, sequence, xxhash64

from outskirts.functions.arrays import to_matrix
from outskirts.operators.frames import top_n_per_group
from outskirts.validation import require_integer

_TREE_SCHEMA = (
    "tree int, axes array<bigint>, cuts array<double>, path_lengths array<double>"
)
_HASH_RANGE = 1 << 60


def expected_path_length(n: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``n`` vectors."""
    return 2 * sum(1 / i for i in range(2, n + 1))


def _build_tree(
    sample: np.ndarray, height: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Build a full binary tree in heap order. Below a node that cannot be split, all vectors are routed left."""
    n_leaves = 2**height
    axes = np.zeros(n_leaves, np.int64)
    thresholds = np.full(n_leaves, np.inf)
    path_lengths = np.zeros(n_leaves)
    stack = [(1, 0, sample)]
    while stack:
        node, depth, subset = stack.pop()
        low = subset.min(axis=1, initial=np.inf)
        high = subset.max(axis=1, initial=-np.inf)
        if depth == height or not (low < high).any():
            path_lengths[(node << (height - depth)) - n_leaves] = (
                depth + expected_path_length(subset.shape[1])
            )
            continue
        axes[node] = axis = rng.choice(np.flatnonzero(low < high))
        thresholds[node] = rng.uniform(low[axis], high[axis])
        is_right = subset[axis] > thresholds[node]
        stack += [
            (2 * node, depth + 1, subset[:, ~is_right]),
            (2 * node + 1, depth + 1, subset[:, is_right]),
        ]
    return {"axes": axes, "cuts": thresholds, "path_lengths": path_lengths}


def _sample_per_tree(
    vectors: DataFrame, n: int, trees: int, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` vectors per ``tree`` from about twice as many hash-assigned candidates."""
    trees_per_vector = trees * min(1, 2 * sample_size / max(n, 1))
    id_hash = pmod(xxhash64("id", lit(seed)), _HASH_RANGE)
    candidates = (
        vectors.filter(id_hash < trees_per_vector * float(_HASH_RANGE))
        .withColumn(
            "offer", explode(sequence(lit(1), lit(math.ceil(trees_per_vector))))
        )
        .withColumn("tree", ((id_hash + col("offer")) % trees).cast("int"))
    )
    return top_n_per_group(
        candidates, sample_size, [xxhash64("id", "tree")], ["tree"]
    ).select("tree", "coords")


def isolation_scores(
    vectors: DataFrame,
    dims: int,
    trees: int = 100,
    sample_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return the ``mean_path_length`` and a ``score`` from 0 to 1 per ``id``; well above 0.5 indicates an outlier.

    Trees are trained in parallel, and the model size depends only on ``trees`` and ``sample_size``. Scores are
    deterministic for the same vectors and seed, regardless of partitioning.
    """
    require_integer("trees", trees, at_least=1)
    require_integer("sample_size", sample_size, at_least=2)
    n = vectors.count()
    height = math.ceil(math.log2(sample_size))

    def fit_tree(sample: pa.Table) -> pa.Table:
        rng = np.random.default_rng([seed, sample["tree"][0].as_py()])
        tree = _build_tree(
            to_matrix(sample["coords"].combine_chunks(), dims), height, rng
        )
        return pa.table(
            {
                "tree": sample["tree"][:1],
                **{name: [values] for name, values in tree.items()},
            }
        )

    trees_df = (
        _sample_per_tree(vectors, n, trees, sample_size, seed)
        .groupBy("tree")
        .applyInArrow(fit_tree, _TREE_SCHEMA)
    )
    tree_columns = trees_df.toArrow().sort_by("tree").drop_columns("tree").columns
    forest = list(
        zip(
            *(
                to_matrix(column.combine_chunks(), 2**height).T.copy()
                for column in tree_columns
            )
        )
    )

    @arrow_udf("double")
    def mean_path_length(coords: pa.Array) -> pa.Array:
        values = coords.flatten().to_numpy()
        offsets = np.arange(len(coords)) * dims
        total_lengths = np.zeros(len(coords))
        for axes, thresholds, path_lengths in forest:
            node = np.ones(len(coords), np.int64)
            for _ in range(height):
                node = 2 * node + (values[offsets + axes[node]] > thresholds[node])
            total_lengths += path_lengths[node - 2**height]
        return pa.array(total_lengths / len(forest))

    expected_length = expected_path_length(min(n, sample_size))
    score = (
        F.pow(2.0, -col("mean_path_length") / expected_length)
        if expected_length
        else lit(0.5)
    )
    return vectors.select(
        "id", mean_path_length("coords").alias("mean_path_length")
    ).withColumn("score", score)
