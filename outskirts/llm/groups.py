"""Shared helpers for the near-duplicate operators: splitting hot keys into tiles and finding connected components."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    xxhash64,
)

from outskirts.operators.skew import lookup_join, salted_join
from outskirts.sources.scratch import materialize

LINKS_PER_TASK = 1_000_000


class Tiling:
    """Splits the rows of each key into tiles (hash buckets) of roughly ``size`` rows at most."""

    def __init__(self, df: DataFrame, keys: Sequence[str], size: int):
        self.keys = list(keys)
        tile_counts = df.groupBy(self.keys).agg(ceil(count("*") / size).alias("tiles"))
        self._crowded = materialize(tile_counts.filter(col("tiles") > 1))

    def _with_count(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self._crowded, self.keys, "left").fillna(1, ["tiles"])

    def deal(self, df: DataFrame, id_col: str) -> DataFrame:
        """Add each key's number of ``tiles``, and assign each row a ``tile`` by hashing its unique ``id_col``."""
        return self._with_count(df).withColumn(
            "tile", pmod(xxhash64(id_col), col("tiles"))
        )

    def visit(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every ``tile`` of its key."""
        all_tiles = explode(sequence(lit(0), col("tiles") - 1))
        return self._with_count(df).withColumn("tile", all_tiles).drop("tiles")


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition to the full shuffle partition count. Tiles are small but compute-heavy, so must not be coalesced."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


class UnionFind:
    """Union-find over ``range(size)``. ``root`` maps each element to the smallest element in its component."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, first: np.ndarray, second: np.ndarray) -> None:
        """Union each pair by linking the larger root to the smaller, then compress paths by pointer jumping."""
        while (is_disjoint := self.root[first] != self.root[second]).any():
            first = self.root[first[is_disjoint]]
            second = self.root[second[is_disjoint]]
            np.minimum.at(
                self.root, np.maximum(first, second), np.minimum(first, second)
            )
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = np.concatenate(
        [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ],
        axis=1,
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    union_find = UnionFind(len(nodes))
    union_find.join(*node_indices.reshape(2, -1))
    yield pa.record_batch({"node": nodes, "component": nodes[union_find.root]})


def connected_components(edges: DataFrame, step: int = 0) -> DataFrame:
    """Label each ``node`` that has an edge to an ``other_node`` with a ``component``: the id of one of its members.

    Each node is contracted into the node with the lowest hash in its neighborhood, which shrinks any graph by a constant
    factor (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018). This
    repeats until the remaining edge count fits in a single task. Each iteration is materialized.
    """
    low = least("node", "other_node")
    high = greatest("node", "other_node")
    edges = materialize(
        edges.filter(low < high)
        .select(low.alias("node"), high.alias("other_node"))
        .distinct()
    )
    n_edges = edges.count()
    if n_edges == 0:
        return edges.toDF("node", "component")
    if n_edges <= LINKS_PER_TASK:
        return materialize(
            edges.coalesce(1).mapInArrow(
                _local_components, "node bigint, component bigint"
            )
        )

    endpoints = array("node", "other_node")
    neighbors = edges.withColumn("from", explode(endpoints)).select(
        col("from").alias("node"), explode(endpoints).alias("to")
    )
    contractions = materialize(
        neighbors.groupBy("node").agg(
            min_by("to", xxhash64("to", lit(step))).alias("to")
        )
    )
    for _ in edges.columns:
        edges = (
            salted_join(edges, contractions, ["node"])
            .select("other_node", "to")
            .toDF("node", "other_node")
        )
    components = connected_components(edges, step + 1).toDF("to", "component")
    labeled = salted_join(contractions, components, ["to"], "left")
    return materialize(
        labeled.select("node", coalesce("component", "to").alias("component"))
    )


def add_representatives(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``leader`` column to each unique ``node``: the minimum ``first`` in its connected component."""
    components = connected_components(edges)
    component_leaders = (
        nodes.join(components, "node")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    node_leaders = salted_join(components, component_leaders, ["component"]).drop(
        "component"
    )
    return nodes.join(node_leaders, "node", "left").withColumn(
        "leader", coalesce("leader", "first")
    )
