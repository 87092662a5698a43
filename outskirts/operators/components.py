"""Connected components of a graph with spatially local links, such as links between nearby cells."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, row_number

from outskirts.functions.geometry import CELL_COLUMNS
from outskirts.sources.scratch import materialize

PATCH_CELLS = 128
PATCH_GROWTH_FACTOR = 8
LINKS_PER_TASK = 1_000_000


def _label_patch_components(patch: tuple[pa.Scalar, ...], links: pa.Table) -> pa.Table:
    """Label each node with the lowest node reachable within the patch, using hooking and pointer jumping."""
    endpoints = np.concatenate(
        [links["node"].to_numpy(), links["other_node"].to_numpy()]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    src, dst = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    patch_columns = {
        name: np.full(len(nodes), index.as_py())
        for name, index in zip(CELL_COLUMNS, patch)
    }
    return pa.table({"node": nodes, "root": nodes[root], **patch_columns})


def connected_components(
    links: DataFrame, patch_side: float = PATCH_CELLS
) -> DataFrame:
    """Label every linked ``node`` with its ``component``, the lowest node it is connected to.

    Each link has ``node``, ``other_node`` and its cell columns. Square patches of cells are processed in
    parallel. Nodes that appear in several patches create links between their roots, and this much smaller
    graph is solved recursively on larger patches. The number of passes therefore grows with the logarithm
    of the grid width, not with the graph diameter.
    """
    patch = [
        (col(index) / patch_side).cast("long").alias(index) for index in CELL_COLUMNS
    ]
    labels = materialize(
        links.select("node", "other_node", *patch)
        .groupBy(*CELL_COLUMNS)
        .applyInArrow(
            _label_patch_components,
            "node bigint, root bigint, cell_i bigint, cell_j bigint",
        )
        .withColumn(
            "lowest", F.min("root").over(Window.partitionBy("node").orderBy("root"))
        )
        .withColumn(
            "sighting", row_number().over(Window.partitionBy("node").orderBy("root"))
        )
    )
    roots = labels.filter(col("sighting") == 1).select("node", "root")
    root_links = labels.filter(col("root") != col("lowest")).select(
        "root", "lowest", *CELL_COLUMNS
    )
    n_root_links = root_links.count()
    if n_root_links == 0:
        return roots.toDF("node", "component")
    next_side = PATCH_GROWTH_FACTOR if n_root_links > LINKS_PER_TASK else float("inf")
    merged = connected_components(
        root_links.toDF("node", "other_node", *CELL_COLUMNS).distinct(), next_side
    )
    return roots.join(merged.toDF("root", "component"), "root", "left").select(
        "node", coalesce("component", "root").alias("component")
    )
