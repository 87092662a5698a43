"""Compute the minimum spanning forest of a graph of any size using Boruvka's algorithm."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    pmod,
    when,
    xxhash64,
)

from outskirts.operators.frames import count_rows, top_n_per_group, union_by_name
from outskirts.operators.skew import lookup_join
from outskirts.sources.scratch import materialize

LINKS_PER_TASK = 250_000
EDGE_COLUMNS = ["cost", "id", "other_id"]
_ID_COLUMNS = EDGE_COLUMNS[1:]
_ENDPOINT_COLUMNS = ["node", "other_node"]

Edges = pa.Table | pa.RecordBatch


def _sort_and_index_edges(
    links: Edges, sort_columns: Sequence[str], ends: Sequence[str]
) -> tuple[Edges, np.ndarray, np.ndarray]:
    """Return the sorted edges, their distinct nodes, and each edge's endpoints as indices into those nodes."""
    links = links.sort_by([(name, "ascending") for name in sort_columns])
    nodes, endpoint_indices = np.unique(
        np.concatenate([links[endpoint].to_numpy() for endpoint in ends]),
        return_inverse=True,
    )
    return links, nodes, endpoint_indices.reshape(2, len(links))


def _contract_edges(
    ends: np.ndarray, is_pinned: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Repeatedly merge each component without a pinned node along its first outgoing edge, until none can merge.

    Return a mask of the selected edges and the root of every node.
    """
    root = np.arange(len(is_pinned))
    is_selected = np.zeros(ends.shape[1], bool)
    active_edges = np.arange(ends.shape[1])
    while True:
        src_root, dst_root = root[ends[:, active_edges]]
        is_active = (src_root != dst_root) & ~(
            is_pinned[src_root] & is_pinned[dst_root]
        )
        active_edges = active_edges[is_active]
        src_root = src_root[is_active]
        dst_root = dst_root[is_active]
        if len(active_edges) == 0:
            return is_selected, root
        min_edge = np.full(len(root), len(active_edges))
        parent = np.arange(len(root))
        for endpoint_root in (src_root, dst_root):
            np.minimum.at(min_edge, endpoint_root, np.arange(len(active_edges)))
        components = np.flatnonzero((min_edge < len(active_edges)) & ~is_pinned)
        selected = min_edge[components]
        is_selected[active_edges[selected]], parent[components] = (
            True,
            src_root[selected] + dst_root[selected] - components,
        )
        new_roots = components[
            (parent[parent[components]] == components)
            & (components < parent[components])
        ]
        parent[new_roots] = new_roots
        while (parent[parent] != parent).any():
            parent = parent[parent]
        root = parent[root]


def without_cycles(
    links: Edges, cost: str = "cost", ends: Sequence[str] = _ID_COLUMNS
) -> Edges:
    """Return the minimum spanning forest of a small set of edges, each given with the lower id first.

    The dropped edges cannot be in the minimum spanning forest of any supergraph either.
    """
    links, nodes, endpoint_indices = _sort_and_index_edges(
        links, [cost, *_ID_COLUMNS], ends
    )
    return links.filter(
        _contract_edges(endpoint_indices, np.zeros(len(nodes), bool))[0]
    )


def _compute_remaining_forest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        yield from without_cycles(
            pa.Table.from_batches(batches), ends=_ENDPOINT_COLUMNS
        ).to_batches()


def _compute_patch_forest(rows: pa.Table) -> pa.Table:
    """Return a patch's forest with each endpoint's root. Rows with only an ``id`` mark nodes shared between patches."""
    links, nodes, endpoint_indices = _sort_and_index_edges(
        without_cycles(rows.select(EDGE_COLUMNS).drop_null()), EDGE_COLUMNS, _ID_COLUMNS
    )
    _, root = _contract_edges(
        endpoint_indices,
        np.isin(nodes, rows.filter(rows["other_id"].is_null())["id"].to_numpy()),
    )
    return pa.table(
        [*links.columns, *nodes[root[endpoint_indices]]],
        names=[*EDGE_COLUMNS, *_ENDPOINT_COLUMNS],
    )


def _contract_patches(links: DataFrame) -> DataFrame:
    """Return the candidate edges for the forest. Those with ``node == other_node`` are guaranteed to be in it.

    A component with no shared nodes has all its edges in one patch, so its local minimum-cost edge is also its global
    one. Such components are merged until they contain a shared node, leaving only the edges between those unresolved.
    """
    links = materialize(links)
    oversized_patches = materialize(
        count_rows(links, "size", ["patch"]).filter(col("size") > LINKS_PER_TASK)
    )
    salt = pmod(xxhash64(*EDGE_COLUMNS), ceil(col("size") / LINKS_PER_TASK))
    salted_edges = lookup_join(links, oversized_patches, ["patch"], "left").select(
        *EDGE_COLUMNS, xxhash64("patch", salt).alias("patch")
    )
    patch_nodes = salted_edges.select(
        explode(array(*_ID_COLUMNS)).alias("id"), "patch"
    ).distinct()
    shared_nodes = (
        patch_nodes.withColumn("n", count("*").over(Window.partitionBy("id")))
        .filter("n > 1")
        .drop("n")
    )
    schema = links.selectExpr(
        *EDGE_COLUMNS, "id AS node", "other_id AS other_node"
    ).schema
    return materialize(
        union_by_name(salted_edges, shared_nodes)
        .groupBy("patch")
        .applyInArrow(_compute_patch_forest, schema)
    )


def _find_roots(min_edges: DataFrame) -> DataFrame:
    """Find each ``node``'s root by pointer jumping. A root is the lower of two nodes that selected the same edge."""
    is_root = (count("*").over(Window.partitionBy("id", "other_id")) == 2) & (
        col("node") < col("to")
    )
    pointers = materialize(
        min_edges.select(
            "node", when(is_root, col("node")).otherwise(col("to")).alias("to")
        )
    )
    while True:
        jumped = lookup_join(pointers, pointers.toDF("to", "onward"), ["to"])
        jumped = materialize(
            jumped.selectExpr("node", "onward AS to", "onward != to AS has_moved")
        )
        pointers = jumped.drop("has_moved")
        if jumped.filter("has_moved").isEmpty():
            return pointers


def minimum_spanning_forest(links: DataFrame) -> DataFrame:
    """Return the minimum spanning forest of the edges between ``id`` and ``other_id``.

    Edges are returned with the lower id first, and are ranked by ``cost`` with ties broken by those ids. Each iteration
    contracts every node's minimum-cost edge, at least halving the node count, until the remaining edges fit one task.

    Nearby edges may share a value in an optional ``patch`` column. Patches are then contracted in parallel first, so
    the iterations only process what crosses patch boundaries. The result does not depend on the choice of patches.
    """
    normalized = links.filter("id != other_id").withColumns(
        {"id": least(*_ID_COLUMNS), "other_id": greatest(*_ID_COLUMNS)}
    )
    if "patch" in links.columns:
        contracted = _contract_patches(normalized.select(*EDGE_COLUMNS, "patch"))
        remaining = contracted.filter("node != other_node")
        forest_parts = [contracted.filter("node = other_node").select(EDGE_COLUMNS)]
    else:
        remaining = normalized.selectExpr(
            *EDGE_COLUMNS, "id AS node", "other_id AS other_node"
        )
        forest_parts = []
    remaining = materialize(remaining.distinct())
    while remaining.count() > LINKS_PER_TASK:
        bidirectional = remaining.selectExpr(
            *EDGE_COLUMNS, "stack(2, node, other_node, other_node, node) AS (node, to)"
        )
        min_edges = materialize(
            top_n_per_group(bidirectional, 1, EDGE_COLUMNS, ["node"])
        )
        forest_parts.append(min_edges.select(EDGE_COLUMNS).distinct())
        roots = _find_roots(min_edges)
        for endpoint in _ENDPOINT_COLUMNS:
            remaining = lookup_join(
                remaining, roots.toDF(endpoint, f"{endpoint}_root"), [endpoint]
            )
        new_endpoints = {
            endpoint: func("node_root", "other_node_root")
            for endpoint, func in zip(_ENDPOINT_COLUMNS, (least, greatest))
        }
        crossing_edges = (
            remaining.withColumns(new_endpoints)
            .filter("node != other_node")
            .select(*EDGE_COLUMNS, *_ENDPOINT_COLUMNS)
        )
        remaining = materialize(
            top_n_per_group(crossing_edges, 1, EDGE_COLUMNS, _ENDPOINT_COLUMNS).drop(
                "place"
            )
        )
    return union_by_name(
        *forest_parts,
        remaining.coalesce(1)
        .mapInArrow(_compute_remaining_forest, remaining.schema)
        .select(EDGE_COLUMNS),
    )
