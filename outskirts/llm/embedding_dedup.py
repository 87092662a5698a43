"""Find near-duplicate embeddings by cosine similarity, using the posting lists of a pivot-permutation index.

Identical vectors are deduplicated first. Each distinct vector is added to the posting lists of its nearest pivots, and
long lists are split into tiles. Each task processes one pair of tiles and selects candidates by their shared pivots.
The lists hold only sketches quantized to one byte per component, which prune nearly all candidates with no false
negatives. Full vectors are joined in only for the remaining candidates, which are verified in double precision. Tasks
emit link counts and a spanning forest, never all the pairs of a component.

Links between members of a dense cluster ("inner" vectors) are counted without pairwise comparison; see ``crowds``.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from outskirts.llm.crowds import NO_CLUSTER, DenseClusters, find_dense_clusters
from outskirts.llm.groups import (
    UnionFind,
    Tiling,
    add_representatives,
    repartition_by_keys,
)
from outskirts.llm.pivot_index import (
    PivotIndex,
    plan_index,
    count_shared_pivots,
    normalize_rows,
)
from outskirts.llm.tasks import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    cache_per_worker,
)
from outskirts.operators.skew import salted_join
from outskirts.sources.scratch import materialize
from outskirts.validation import require_integer

TILE_VECTORS = 2048
QUERY_BLOCK_SIZE = 4096
_ROW_BATCH_SIZE = 64
_SINGLE_PRECISION_MARGIN = 1e-4
_DIGEST_COLUMNS = ["digest_low", "digest_high"]
_TILE_PAIR_KEYS = ["pivot", "length", "low", "high"]
_EDGE_SCHEMA = "node bigint, other_node bigint, n_links bigint"


def _lists_to_matrix(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Convert equal-length lists to the rows of a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _fold_to_width(lists: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Convert lists to fixed-width rows: shorter lists are zero-padded, and longer ones wrap around and are summed."""
    offsets = lengths_to_offsets(pc.list_value_length(lists).to_numpy())
    rows = offsets_to_segment_ids(offsets)
    flat_indices = rows * width + (np.arange(len(rows)) - offsets[rows]) % width
    return np.bincount(
        flat_indices, pc.list_flatten(lists).to_numpy(), len(lists) * width
    ).reshape(-1, width)


def _rescale_vectors(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Convert vectors to double precision, scaling each by a power of two so that its squares cannot overflow."""
    values = _lists_to_matrix(lists).astype(np.float64)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.sqrt(
            np.outer(*(np.einsum("ij,ij->i", side, side) for side in (left, right)))
        )
    )


def _select_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``vector``, which is null unless the embedding is finite and nonzero."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    return embeddings.select(
        col("vec_id").cast("long"), when(is_valid, col("embedding")).alias("vector")
    )


def _serialize_rows(rows: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix to bytes."""
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _deserialize_rows(rows: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), dtype).reshape(len(rows), -1)


def _add_index_signatures(
    nodes: DataFrame, index: PivotIndex, clusters: DenseClusters
) -> DataFrame:
    """Compute each node's posting ``lists``, signature (``pivots``), dense cluster (``crowd``) and vector ``sketch``.

    ``sketch * step`` approximates the centered unit vector, and ``error`` is the norm of the quantization residual.
    """
    get_models = cache_per_worker(nodes.sparkSession, tuple, (index, clusters))
    schema = "lists array<int>, pivots binary, crowd int, sketch binary, step float, error float"

    def encode_batch(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
        local_index, local_clusters = get_models()
        units = normalize_rows(_rescale_vectors(batch["vector"]))
        width = len(local_index.center)
        if length == width:
            pivots = local_index.describe(units)
            cluster = local_clusters.of(units)
            centered = units - local_index.center
        else:
            pivots = local_index.describe(
                normalize_rows(_fold_to_width(batch["vector"], width))
            )
            cluster = np.full(len(units), NO_CLUSTER, np.int32)
            centered = units
        step = np.maximum(np.abs(centered).max(axis=1, keepdims=True), 1e-6) / 127
        sketch = np.rint(centered / step).astype(np.int8)
        lists = pivots[:, : local_index.listed]
        columns = {
            "lists": pa.ListArray.from_arrays(
                np.arange(len(lists) + 1) * lists.shape[1], lists.ravel()
            ),
            "pivots": _serialize_rows(
                pivots.astype(np.min_scalar_type(len(local_index.pivots)))
            ),
            "crowd": cluster,
            "sketch": _serialize_rows(sketch),
            "step": step.ravel(),
            "error": np.linalg.norm(centered - sketch * step, axis=1),
        }
        return pa.record_batch(
            {"node": batch["node"], "copies": batch["copies"], **columns}
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"]).to_numpy()
            yield from (
                encode_batch(batch.filter(lengths == length), length)
                for length in np.unique(lengths)
            )

    return materialize(
        nodes.drop("first").mapInArrow(
            encode_partition, f"node bigint, copies bigint, {schema}"
        )
    )


def _intra_cluster_edges(signatures: DataFrame) -> DataFrame:
    members = signatures.filter(col("crowd") != NO_CLUSTER)
    clusters = members.groupBy("crowd").agg(
        F.min("node").alias("other_node"), F.sum("copies").alias("all_copies")
    )
    n_links = (col("all_copies") - col("copies")).alias("n_links")
    # Safe to broadcast: there are fewer clusters than sampled vectors.
    return members.join(broadcast(clusters), "crowd").select(
        "node", "other_node", n_links
    )


def replicate_to_tile_pairs(postings: DataFrame) -> DataFrame:
    """Replicate each posting to every tile pair (``low``, ``high``) it belongs to. Two inner postings are never paired.

    Inner tiles have negative ids, except the first, which is included wherever an outer tile is paired with itself.
    Postings of the outer tile ``high`` are flagged ``is_left``.
    """
    tiling = Tiling(postings, ["pivot", "inner"], TILE_VECTORS)
    own_tile = col("own_tile")
    tile = col("tile")
    is_inner = col("is_inner")
    other_is_inner = col("inner")
    tiled = (
        tiling.deal(postings, "node")
        .drop("tiles")
        .withColumnsRenamed({"tile": "own_tile", "inner": "is_inner"})
    )
    inner_flags = explode(when(is_inner, lit([False])).otherwise(lit([False, True])))
    replicas = tiling.visit(tiled.withColumn("inner", inner_flags)).filter(
        ~other_is_inner | (tile > 0)
    )
    own = when(~is_inner, own_tile).when(own_tile > 0, -own_tile).otherwise(tile)
    other = when(other_is_inner, -tile).otherwise(tile)
    pair_cols = {
        "low": least(own, other),
        "high": greatest(own, other),
        "is_left": ~is_inner & (own >= other),
    }
    return replicas.withColumns(pair_cols).drop("own_tile", "tile", "is_inner", "inner")


def _find_candidate_pairs(
    left: np.ndarray, right: np.ndarray, pivot: int, listed: int, min_shared: int
) -> np.ndarray:
    """Return a mask of the signature pairs that share ``min_shared`` pivots but no posting list of a lower pivot."""

    def lower_pivots(signatures: np.ndarray, fill_value: int) -> np.ndarray:
        return np.where(
            signatures[:, :listed] < pivot, signatures[:, :listed], fill_value
        )

    return (count_shared_pivots(left, right) >= min_shared) & (
        count_shared_pivots(lower_pivots(left, -1), lower_pivots(right, -2)) == 0
    )


def _iter_candidate_blocks(
    postings: pa.Table, listed: int, min_shared: int, n_pivots: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a tile pair's candidates in blocks of (left row indices, right row indices, candidate mask)."""
    pivot, _, low, high = (postings[name][0].as_py() for name in _TILE_PAIR_KEYS)
    node = postings["node"].to_numpy()
    is_left = postings["is_left"].to_numpy()
    pivots = _deserialize_rows(postings["pivots"], np.min_scalar_type(n_pivots)).astype(
        np.int32
    )
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(~is_left | (low == high))
    candidates = _find_candidate_pairs(
        pivots[left], pivots[right], pivot, listed, min_shared
    )
    candidates &= ~is_left[right] | (node[left, None] < node[right])
    for start in range(0, len(left), _ROW_BATCH_SIZE):
        block = candidates[start : start + _ROW_BATCH_SIZE]
        has_candidate = block.any(axis=0)
        yield left[start : start + _ROW_BATCH_SIZE], right[has_candidate], block[
            :, has_candidate
        ]


def _apply_per_tile_pair(
    postings: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    return (
        repartition_by_keys(postings, _TILE_PAIR_KEYS)
        .groupBy(_TILE_PAIR_KEYS)
        .applyInArrow(func, schema)
    )


def _search_posting_lists(
    nodes: DataFrame, signatures: DataFrame, index: PivotIndex, min_cosine: float
) -> DataFrame:
    """Return edges from each ``node`` to an ``other_node`` in its component, with a partial ``n_links`` count."""
    index_params = (index.listed, index.min_shared, len(index.pivots))
    radius = (2 - 2 * min_cosine) ** 0.5
    passthrough_cols = [*_TILE_PAIR_KEYS, "is_left", "node", "pivots"]

    def filter_by_sketch(table: pa.Table) -> pa.Table:
        sketches = (
            _deserialize_rows(table["sketch"], np.int8)
            * table["step"].to_numpy()[:, None]
        )
        sq_norms = np.einsum("ij,ij->i", sketches, sketches)
        error = table["error"].to_numpy()
        may_link = np.zeros(len(table), bool)
        for rows, columns, candidates in _iter_candidate_blocks(table, *index_params):
            sq_distances = (
                sq_norms[rows, None]
                + sq_norms[columns]
                - 2 * sketches[rows] @ sketches[columns].T
            )
            candidates &= (
                sq_distances
                <= (radius + error[rows, None] + error[columns]) ** 2
                + _SINGLE_PRECISION_MARGIN
            )
            may_link[rows[candidates.any(axis=1)]] = may_link[
                columns[candidates.any(axis=0)]
            ] = True
        return table.select(passthrough_cols).filter(may_link)

    def verify(table: pa.Table) -> pa.Table:
        node = table["node"].to_numpy()
        copies = table["copies"].to_numpy()
        vectors = _rescale_vectors(table["vector"])
        forest = UnionFind(len(node))
        n_links = np.zeros(len(node), np.int64)
        for rows, columns, candidates in _iter_candidate_blocks(table, *index_params):
            links = candidates & (
                _cosines(vectors[rows], vectors[columns]) >= min_cosine
            )
            n_links[rows] += links @ copies[columns]
            n_links[columns] += copies[rows] @ links
            row_idx, col_idx = np.nonzero(
                links & (forest.root[rows, None] != forest.root[columns])
            )
            forest.join(rows[row_idx], columns[col_idx])
        return pa.table(
            {"node": node, "other_node": node[forest.root], "n_links": n_links}
        ).filter(n_links > 0)

    tiling_cols = {
        "inner": col("crowd") != NO_CLUSTER,
        "length": octet_length("sketch"),
    }
    postings = signatures.withColumns(tiling_cols).withColumn("pivot", explode("lists"))
    tile_pairs = replicate_to_tile_pairs(postings).select(
        *passthrough_cols, "sketch", "step", "error"
    )
    prefiltered = _apply_per_tile_pair(
        tile_pairs, filter_by_sketch, tile_pairs.select(passthrough_cols).schema.toDDL()
    )
    return _apply_per_tile_pair(
        materialize(prefiltered).join(nodes.drop("first"), "node"), verify, _EDGE_SCHEMA
    )


def _sample_vectors(nodes: DataFrame, n_nodes: int, size: int) -> np.ndarray:
    """Sample up to ``size`` vectors in pseudorandom order, padded or folded to their most common length."""
    bucket = pmod(xxhash64("vector"), lit(n_nodes))
    sample = (
        nodes.filter(bucket < 2 * size)
        .orderBy(bucket, "vector")
        .limit(size)
        .select("vector")
        .toArrow()["vector"]
    )
    return _fold_to_width(
        sample, pc.mode(pc.list_value_length(sample))[0]["mode"].as_py()
    )


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.98,
    max_pivots: int = 32_768,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the connected component's smallest id) and ``kept`` per row.

    Every link has a similarity of at least ``min_cosine``. The index is tuned for the target ``recall`` at that
    threshold, and recall is higher for closer pairs. It is fitted on at most ``max_pivots`` vectors plus a few
    thousand, and indexes all rows.

    Vectors that are null, zero, or have a null or non-finite component have no links, and vectors of different lengths
    never link. Duplicate rows are separate vectors and link with each other. ``kept`` is true if the row's id equals
    its ``component_id``, which is null if all ids in the component are null.
    """
    if not 0 < min_cosine <= 1 or not 0 < recall <= 1:
        raise ValueError(
            f"min_cosine and recall must be above 0 and at most 1, got {min_cosine!r} and {recall!r}"
        )
    require_integer("max_pivots", max_pivots, at_least=1)
    rows = _select_vectors(embeddings)
    distinct = rows.groupBy("vector").agg(
        F.min("vec_id").alias("first"), count("*").alias("copies")
    )
    nodes = materialize(
        distinct.dropna(subset="vector").withColumn(
            "node", monotonically_increasing_id()
        )
    )

    edges = nodes.select(
        "node", col("node").alias("other_node"), lit(0).alias("n_links")
    )
    if (n_nodes := nodes.count()) > 1:
        index, sample = plan_index(
            partial(_sample_vectors, nodes, n_nodes),
            n_nodes,
            min_cosine,
            recall,
            max_pivots,
        )
        signatures = _add_index_signatures(
            nodes, index, find_dense_clusters(sample, min_cosine)
        )
        edges = materialize(
            _search_posting_lists(nodes, signatures, index, min_cosine).union(
                _intra_cluster_edges(signatures)
            )
        )

    counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    # Use a 128-bit digest of the vector as the join key to avoid shuffling the vectors again.
    digest = [
        xxhash64(lit(seed), "vector").alias(name)
        for seed, name in enumerate(_DIGEST_COLUMNS)
    ]
    groups = add_representatives(
        nodes.select("node", "first", "copies", *digest), edges
    ).join(counts, "node", "left")
    component_id = coalesce("leader", "vec_id")
    return salted_join(
        rows.select("vec_id", *digest), materialize(groups), _DIGEST_COLUMNS, "left"
    ).select(
        "vec_id",
        (coalesce("n_links", lit(0)) + coalesce(col("copies") - 1, lit(0))).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def measure_recall(
    embeddings: DataFrame, groups: DataFrame, min_cosine: float = 0.9, every: int = 50
) -> float | None:
    """Return the fraction of true links found in ``groups``, for query vectors whose id is divisible by ``every``.

    Queries are compared with all rows by brute force, one block at a time. Returns None if there are no true links.
    """
    rows = _select_vectors(embeddings).dropna(subset="vector")
    is_query = col("vec_id") % every == 0
    n_blocks = -(-rows.filter(is_query).count() // QUERY_BLOCK_SIZE)

    def group_by_length(lists: pa.ChunkedArray | pa.Array) -> dict[int, np.ndarray]:
        lengths = pc.list_value_length(lists).to_numpy()
        return {
            length: _rescale_vectors(lists.filter(lengths == length))
            for length in np.unique(lengths)
        }

    def count_true_links(block: int) -> int:
        queries = rows.filter(
            is_query & (pmod(xxhash64("vec_id"), lit(n_blocks)) == block)
        ).toArrow()["vector"]
        by_length = group_by_length(queries)

        def count_partition_links(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            n_links = 0
            for length, vectors in (
                entry
                for batch in batches
                for entry in group_by_length(batch["vector"]).items()
            ):
                for start in range(0, len(by_length.get(length, ())), _ROW_BATCH_SIZE):
                    n_links += (
                        _cosines(
                            by_length[length][start : start + _ROW_BATCH_SIZE], vectors
                        )
                        >= min_cosine
                    ).sum()
            yield pa.record_batch({"n_links": [n_links]})

        return rows.mapInArrow(count_partition_links, "n_links bigint").agg(
            F.sum("n_links")
        ).first()[0] - len(queries)

    n_true_links = sum(map(count_true_links, range(n_blocks)))
    return (
        groups.filter(is_query).agg(F.sum("n_links")).first()[0] / n_true_links
        if n_true_links
        else None
    )
