"""Find connected areas of inliers, either as regions of grid cells or as exact DBSCAN clusters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from outskirts.functions.geometry import CELL_COLUMNS, clique_cell_columns
from outskirts.operators.components import connected_components
from outskirts.operators.frames import union_by_name
from outskirts.operators.neighbors import outliers, distance_join
from outskirts.operators.points import bounding_box_aggs
from outskirts.operators.skew import salted_join
from outskirts.operators.stencils import (
    join_nearby_cells,
    square_stencil,
    aggregate_stencils,
)
from outskirts.operators.tile_joins import count_within_radius
from outskirts.operators.tiles import sort_by_z_order, build_tile_index
from outskirts.sources.scratch import materialize

# Cells with more core points than this are "heavy" and are not joined to each other at the point level.
LIGHT_CELL_POINTS = 64


def find_dense_regions(cells: DataFrame, min_neighbors: int) -> DataFrame:
    """Merge inlier cells that share an edge or a corner into regions, each identified by its lowest cell."""
    inliers = aggregate_stencils(cells, n3=square_stencil(1)).filter(
        col("n3") > min_neighbors
    )
    nodes = materialize(inliers.withColumn("node", monotonically_increasing_id()))
    node_cells = nodes.select("node", *CELL_COLUMNS)
    links = join_nearby_cells(node_cells, node_cells, reach=1).filter(
        col("other_node") <= col("node")
    )
    return (
        nodes.join(connected_components(links), "node")
        .groupBy("component")
        .agg(
            F.min(struct(*CELL_COLUMNS)).alias("first"),
            count("*").alias("n_cells"),
            F.sum("cell_size").alias("n_points"),
        )
        .select("first.*", "n_cells", "n_points")
    )


def _link_heavy_cells(cores: DataFrame, pairs: DataFrame, radius: float) -> DataFrame:
    """Filter ``pairs`` of heavy cells to those linked by neighboring points, without enumerating point pairs.

    Each position near the other cell's bounding box runs a radius query against that cell. The target cell's
    indexes are scaled and appended as two extra coordinates, which puts all other cells outside the radius.
    """

    def coords_with_cell(prefix: str) -> Column:
        return array(
            "x", "y", *(col(prefix + index) * (2.0 * radius) for index in CELL_COLUMNS)
        ).alias("coords")

    dx, dy = (
        greatest(
            col(f"other_min_{axis}") - col(axis),
            col(axis) - col(f"other_max_{axis}"),
            lit(0),
        )
        for axis in "xy"
    )
    positions = materialize(cores.select("node", *CELL_COLUMNS, "x", "y").distinct())
    candidates = salted_join(positions, pairs, ["node", *CELL_COLUMNS]).filter(
        dx * dx + dy * dy < radius * radius
    )
    probes = candidates.select("node", "other_node", coords_with_cell("other_")).toDF(
        "id", "tag", "coords"
    )
    tile_index = build_tile_index(
        positions.select(col("node").alias("id"), coords_with_cell("")), 4
    )
    linked = count_within_radius(
        tile_index, sort_by_z_order(probes, 4), radius, enough=1
    ).filter(col("found") > 0)
    return pairs.join(
        linked.toDF("node", "other_node", "found"), ["node", "other_node"], "left_semi"
    )


def density_clusters(points: DataFrame, radius: float, min_neighbors: int) -> DataFrame:
    """Run DBSCAN and return the ``point_role`` and ``cluster_id`` of each unique ``point_id``.

    Inliers are 'core' points, and connected core points form a cluster identified by its lowest point id. An outlier
    with core neighbors is a 'border' point of the lowest of their clusters; any other outlier is 'noise'. All points
    in a clique cell are neighbors, so the graph needs only one node per cell, identified by its lowest core point id
    (Gan and Tao, "DBSCAN Revisited", SIGMOD 2015).
    """
    points = points.select("point_id", "x", "y")
    non_cores = materialize(outliers(points, radius, min_neighbors).drop("neighbors"))
    cores = points.join(non_cores, "point_id", "left_anti").select(
        "*", *clique_cell_columns(radius)
    )
    cells = cores.groupBy(*CELL_COLUMNS).agg(
        F.min("point_id").alias("node"),
        (count("*") > LIGHT_CELL_POINTS).alias("heavy"),
        *bounding_box_aggs(),
    )
    cells = materialize(cells)
    cores = materialize(
        salted_join(cores, cells.select(*CELL_COLUMNS, "node", "heavy"), CELL_COLUMNS)
    )

    # A single join finds the neighboring cells of both light cells and outliers (the rows with null cell columns).
    probes = union_by_name(
        cores.filter("NOT heavy").select("node", "x", "y", *CELL_COLUMNS),
        non_cores.toDF("node", "x", "y"),
    )
    adjacency = distance_join(probes, cores.select("node", "x", "y"), radius).filter(
        "node != other_node"
    )
    adjacency = materialize(
        adjacency.select("node", "other_node", *CELL_COLUMNS).distinct()
    )
    links = adjacency.filter(col("cell_i").isNotNull())
    heavy = cells.filter("heavy")
    heavy_pairs = join_nearby_cells(
        heavy.select("node", *CELL_COLUMNS), heavy, reach=2
    ).filter("other_node < node")
    if not heavy_pairs.isEmpty():
        links = union_by_name(
            links, _link_heavy_cells(cores.filter("heavy"), heavy_pairs, radius)
        )
    components = connected_components(links)

    border_links = (
        adjacency.filter(col("cell_i").isNull())
        .select("node", "other_node")
        .toDF("point_id", "node")
    )
    cluster = coalesce("component", "node")
    borders = (
        border_links.join(components, "node", "left")
        .groupBy("point_id")
        .agg(F.min(cluster).alias("cluster_id"))
    )
    role = when(col("cluster_id").isNull(), "noise").otherwise("border")
    labeled_cores = salted_join(
        cores.select("point_id", "node"), components, ["node"], "left"
    )
    return union_by_name(
        labeled_cores.select(
            "point_id", lit("core").alias("point_role"), cluster.alias("cluster_id")
        ),
        non_cores.join(borders, "point_id", "left").select(
            "point_id", role.alias("point_role"), "cluster_id"
        ),
    )
