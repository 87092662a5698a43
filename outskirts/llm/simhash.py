"""Near-duplicate detection with SimHash (Charikar, 2002), using exact comparison of fingerprint tiles.

Fingerprints are deduplicated first, then grouped into tiles by population count (the number of set bits). Tiles whose
counts differ by more than the Hamming radius cannot contain a match, so those tile pairs are pruned. NumPy compares
the remaining ones exhaustively with XOR and popcount. Each task emits a spanning forest of its matches, never all the
pairs in a cluster.

To keep the cost per fingerprint from growing with the corpus, a large corpus is tiled in overlapping shards that
together cover every pair within the radius.
"""

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from outskirts.llm.groups import (
    UnionFind,
    Tiling,
    add_representatives,
    repartition_by_keys,
)
from outskirts.llm.tasks import apply_text_udf, unique_column_name
from outskirts.operators.skew import lookup_join, salted_join
from outskirts.sources.scratch import materialize
from outskirts.validation import require_integer

SEED = 42
TILE_FINGERPRINTS = 1 << 15
SHARD_FINGERPRINTS = 1 << 15
_PAIR_BATCH_SIZE = 1 << 17
_TILE_KEYS = ["shard", "ones", "tile"]


def _compute_fingerprint(text: bytes, shingle_size: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def fingerprint(shingle_size: int = 4, column: str = "text") -> Column:
    """Return each text's SimHash as a signed 64-bit integer: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_size`` words
    forms a single shingle. Null texts and texts without words have fingerprint 0.
    """
    require_integer("shingle_words", shingle_size, at_least=1)

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text, shingle_size)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return apply_text_udf(fingerprint_batch, pa.int64(), column)


def shard_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within the radius are equal under at least one mask.

    Each masked value defines a shard. Given ``radius + k`` disjoint bit blocks, ``radius`` differing bits leave at
    least ``k`` blocks unchanged, so every combination of ``k`` blocks is a mask (Manku, Jain and Das Sarma, "Detecting
    Near-Duplicates for Web Crawling", 2007). A larger ``k`` gives more masks but smaller shards, and the ``k`` with
    the lowest estimated cost is chosen. For a small corpus that is 0, which gives a single empty mask.
    """
    target_bits = (n_fingerprints // SHARD_FINGERPRINTS).bit_length()

    def block_width(k: int) -> int:
        return min(-(-target_bits // k), 63 // (radius + k)) if k else 0

    def estimate_cost(k: int) -> int:
        return comb(radius + k, k) * max(
            n_fingerprints >> k * block_width(k), SHARD_FINGERPRINTS // 2
        )

    k = min(range(target_bits + 1), key=estimate_cost)
    blocks = [
        ((1 << block_width(k)) - 1) << (block * block_width(k))
        for block in range(radius + k)
    ]
    return list(map(sum, combinations(blocks, k)))


def build_tile_pairs(nodes: DataFrame, radius: int) -> DataFrame:
    """Return candidate tile pairs as ``left`` and ``right`` arrays of the distinct fingerprints in ``node``."""
    node = col("node")
    shard_keys = [
        xxhash64(lit(mask), node.bitwiseAND(mask))
        for mask in shard_masks(nodes.count(), radius)
    ]
    sharded = nodes.select(
        node, bit_count(node).alias("ones"), explode(array(*shard_keys)).alias("shard")
    )
    tiling = Tiling(sharded, ["shard", "ones"], TILE_FINGERPRINTS)
    tiles = (
        tiling.deal(sharded, "node")
        .groupBy(_TILE_KEYS)
        .agg(collect_list(node).alias("right"))
    )

    popcounts = explode(sequence("left_ones", col("left_ones") + radius))
    candidates = tiling.visit(
        tiles.toDF("shard", "left_ones", "left_tile", "left").withColumn(
            "ones", popcounts
        )
    )
    is_ordered = (col("left_ones") < col("ones")) | (col("left_tile") <= col("tile"))
    return (
        repartition_by_keys(candidates.filter(is_ordered), _TILE_KEYS)
        .join(tiles, _TILE_KEYS)
        .select("left", "right")
    )


def _compare_tile_pair(
    left: np.ndarray, right: np.ndarray, radius: int
) -> pa.RecordBatch:
    nodes = np.concatenate([left, right])
    step = 1 + _PAIR_BATCH_SIZE // len(right)
    forest = UnionFind(len(nodes))
    left = left.view(np.uint64)
    right = right.view(np.uint64)
    for start in range(0, len(left), step):
        matches = np.flatnonzero(
            np.bitwise_count(left[start : start + step, None] ^ right) <= radius
        )
        forest.join(start + matches // len(right), len(left) + matches % len(right))
    is_non_root = nodes != nodes[forest.root]
    return pa.record_batch(
        {"node": nodes[is_non_root], "other_node": nodes[forest.root[is_non_root]]}
    )


def find_hamming_edges(nodes: DataFrame, radius: int) -> DataFrame:
    """Return edges (``node``, ``other_node``) with the same connected components as all pairs within the radius."""
    require_integer("radius", radius, at_least=0)

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*batch.columns):
                yield _compare_tile_pair(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )

    return build_tile_pairs(nodes, radius).mapInArrow(
        compare_tiles, "node bigint, other_node bigint"
    )


def _cluster_fingerprints(fingerprints: DataFrame, rank: str, radius: int) -> DataFrame:
    nodes = materialize(fingerprints.groupBy("node").agg(F.min(rank).alias("first")))
    return add_representatives(nodes, find_hamming_edges(nodes, radius))


def cluster_by_simhash(
    documents: DataFrame, shingle_size: int = 4, radius: int = 4
) -> DataFrame:
    """Cluster documents by SimHash and return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints that differ in at most ``radius`` bits are connected, including those of empty texts.
    ``component_id`` is the smallest id in the connected component, or null if all its ids are null. Duplicate rows
    are preserved.
    """
    hashed = materialize(
        documents.select("doc_id", fingerprint(shingle_size).alias("node"))
    )
    clustered = salted_join(
        hashed,
        materialize(_cluster_fingerprints(hashed, "doc_id", radius).drop("first")),
        ["node"],
    )
    return clustered.select(
        "doc_id", col("node").alias("fingerprint"), col("leader").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``cluster_by_simhash`` cluster, with all its columns.

    Null ids sort last. Ties on id are broken by a hash of the text, and rows that tie on both are deduplicated to one.
    Only those exact duplicates are shuffled, unless the keys to drop are too many to broadcast.
    """
    key_columns = {
        unique_column_name(documents, "row_id"): coalesce(
            col("doc_id").cast("long"), lit(2**63 - 1)
        ),
        unique_column_name(documents, "row_hash"): xxhash64(
            col("doc_id").isNull(), "text"
        ),
    }
    rank = struct(*(value.alias(name) for name, value in key_columns.items()))
    hashed = materialize(
        documents.select(rank.alias("rank"), fingerprint(shingle_size).alias("node"))
    )
    representatives = (
        _cluster_fingerprints(hashed, "rank", radius)
        .filter("first = leader")
        .selectExpr("first AS rank", "leader")
    )
    key_counts = hashed.groupBy("rank").count().join(representatives, "rank", "left")
    duplicates = materialize(
        key_counts.filter("leader IS NULL OR count > 1").selectExpr(
            "rank.*", "leader IS NULL AS goes"
        )
    )
    keyed = documents.withColumns(key_columns)
    keys = list(key_columns)
    exact_duplicates = duplicates.filter("NOT goes")
    deduplicated = lookup_join(keyed, duplicates.select(keys), keys, "left_anti")
    if not exact_duplicates.isEmpty():
        deduplicated = deduplicated.unionByName(
            lookup_join(
                keyed, exact_duplicates.select(keys), keys, "left_semi"
            ).dropDuplicates(keys)
        )
    return deduplicated.drop(*keys)
