"""Jobs that summarize a large point table by its spatial structure or by representative points.

Each job writes a new subfolder under ``folder``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, sqrt

from outskirts.operators.centers import assign_centers, choose_centers
from outskirts.operators.frames import union_by_name
from outskirts.operators.grid import assign_cells, cell_sizes
from outskirts.operators.hierarchy import build_density_tree
from outskirts.operators.neighbors import outliers
from outskirts.operators.quadtree import TILE_COLUMNS, Quadtree
from outskirts.operators.skew import add_row_id
from outskirts.operators.thinning import thin_points
from outskirts.sources.scratch import materialize
from outskirts.sources.tables import publish


def cluster_inliers(
    points: DataFrame,
    key_col: str,
    radius: float,
    min_neighbors: int,
    k: int,
    folder: str,
) -> DataFrame:
    """Write ``k`` ``centers`` for the inliers; return ``is_outlier``, ``center_id`` and ``distance`` per key.

    Outliers are excluded first because each distant one would be selected as a center. Their center and distance
    are null. Rows with the same key must be exact duplicates; they count as mutual neighbors and yield one row.
    """
    points = points.select(key_col, "x", "y")
    outlier_keys = (
        outliers(points, radius, min_neighbors)
        .select(key_col, lit(True).alias("is_outlier"))
        .distinct()
    )
    labeled = materialize(
        points.dropDuplicates([key_col])
        .join(outlier_keys, key_col, "left")
        .fillna(False, "is_outlier")
    )
    inliers = labeled.filter("NOT is_outlier")
    centers = publish(choose_centers(inliers, key_col, k), folder, "centers")
    return union_by_name(
        assign_centers(inliers, centers), labeled.filter("is_outlier")
    ).drop("x", "y")


def write_thinned_points(
    points: DataFrame, key_col: str, radius: float, folder: str
) -> DataFrame:
    """Write the weighted points retained by ``thin_points`` to ``kept``; return ``kept_id`` and ``weight`` per key."""
    thinned = materialize(thin_points(points, key_col, radius))
    publish(thinned.filter("weight > 0").drop("kept_id"), folder, "kept")
    return thinned.drop("x", "y")


def write_points_by_tile(
    points: DataFrame, radius: float, capacity: int, top_level: int, folder: str
) -> DataFrame:
    """Write all ``points`` with their ``Quadtree`` tile; return the tiles with their loads and margins.

    The table is sorted by tile, so reading one tile scans few files. Writes for a hot cell are spread across tasks.
    """
    tree = Quadtree(cell_sizes(points, radius), capacity, top_level)
    tiled = add_row_id(
        tree.assign(assign_cells(points, radius)).select(
            *points.columns, *TILE_COLUMNS
        ),
        "_row",
    )
    publish(
        tiled.repartitionByRange(*TILE_COLUMNS, "_row")
        .sortWithinPartitions(*TILE_COLUMNS)
        .drop("_row"),
        folder,
        "points",
    )
    return tree.with_margins().withColumn("tile_level", col("tile_level").cast("long"))


def write_density_tree(
    points: DataFrame, key_col: str, min_neighbors: int, folder: str
) -> DataFrame:
    """Write the edges from ``build_density_tree`` to ``links`` and return them.

    Each edge includes the ``radius`` above which it connects its endpoints.
    """
    edges = build_density_tree(points, key_col, min_neighbors).select(
        "id", "other_id", sqrt("cost")
    )
    return publish(edges.toDF(key_col, "other_id", "radius"), folder, "links")
