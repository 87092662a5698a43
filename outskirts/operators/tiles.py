"""Partition points of any dimension into small tiles of equal point count, for joins where a fixed grid fits poorly.

Tiles are narrow in dense regions and wide in sparse ones. Each is stored as one row: its points as arrays and their
bounding box. The boxes are tiled recursively until few enough remain to send to every task. The quality of the
tiling only affects performance; a search is exact for any tiling.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    stddev_pop,
)

from outskirts.functions.arrays import partition_points, list_column, rebatch, to_matrix
from outskirts.operators.skew import add_row_id
from outskirts.session import apply_default_config
from outskirts.sources.scratch import materialize

TILE_POINTS = 256
MAX_TOP_BOXES = 2048
# A tile row takes many kilobytes. With Spark's default batch limits, a Python worker would hold thousands at once.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
_TILES_PER_BATCH = 256
_MAX_BATCH_VALUES = 1 << 22
_CURVE_DIMS = 4
_TILE_SCHEMA = (
    "member_ids array<bigint>, member_coords array<double>, member_sizes array<bigint>, "
    "low array<double>, high array<double>, size bigint"
)


class Boxes(NamedTuple):
    """The bounding boxes and point counts of a set of tiles."""

    tiles: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sizes: np.ndarray

    def take(self, selector: np.ndarray) -> "Boxes":
        return Boxes(*(values[..., selector] for values in self))


class TileIndex(NamedTuple):
    """A hierarchical spatial index: leaf tiles of points, upper levels from coarse to fine, and the top-level boxes."""

    dims: int
    tiles: DataFrame
    upper_levels: list[DataFrame]
    top: Boxes

    @property
    def n_points(self) -> int:
        return int(self.top.sizes.sum())


def xy_to_coords(points: DataFrame, key: Column | str | None = None) -> DataFrame:
    """Convert points with ``x`` and ``y`` to this module's schema: ``id`` (0 if there is no key) and ``coords``."""
    return points.select(lit(0) if key is None else key, array("x", "y")).toDF(
        "id", "coords"
    )


def select_widest_axes(points: DataFrame, dims: int) -> list[int]:
    """Select the axes for Z-ordering: all of them if there are few enough, otherwise those with the largest spread."""
    if dims <= _CURVE_DIMS:
        return list(range(dims))
    values = points.select(
        posexplode(F.slice("coords", 1, dims)).alias("axis", "value")
    )
    spreads = values.groupBy("axis").agg(
        stddev_pop(asinh("value")).cast("float").alias("spread")
    )
    return [
        row.axis for row in spreads.orderBy(desc("spread"), "axis").take(_CURVE_DIMS)
    ] or [0]


def _with_z_order(points: DataFrame, dims: int) -> DataFrame:
    """Add ``_curve``, the Z-order (Morton) code that interleaves the bits of the axes from ``select_widest_axes``.

    Coordinates are scaled logarithmically, so that extreme outliers fit without reducing the resolution for the rest.
    """
    widest_axes = select_widest_axes(points, dims)
    axes = range(len(widest_axes))
    bits = 60 // max(len(axes), 2)
    scale_sql = "bigint(least(greatest(asinh(coords[{}]) / 64 + 0.5D, 0), 1) * {})"
    points = points.withColumns(
        {
            f"_bits{axis}": expr(scale_sql.format(widest_axes[axis], 2**bits - 1))
            for axis in axes
        }
    )
    # Spread the bits in progressively shorter runs, until the gaps between them can hold the other dimensions.
    for run in (run for run in (16, 8, 4, 2, 1) if run < bits):
        shift = run * (len(axes) - 1)
        mask = sum(1 << (bit + bit // run * shift) for bit in range(bits))
        shifted = {
            f"_bits{axis}": expr(
                f"(_bits{axis} | shiftleft(_bits{axis}, {shift})) & {mask}"
            )
            for axis in axes
        }
        points = points.withColumns(shifted)
    return points.withColumn(
        "_curve", expr(" | ".join(f"shiftleft(_bits{axis}, {axis})" for axis in axes))
    )


def sort_by_z_order(points: DataFrame, dims: int) -> DataFrame:
    """Range-partition and sort points in Z-order, so that adjacent rows are close in space.

    Ties are broken by coordinates and then by row ID, so even a large group of duplicates is split across partitions.
    """
    keyed = _with_z_order(add_row_id(points, "_row"), dims).select(
        *points.columns, "_curve", "_row"
    )
    sort_keys = ["_curve", "coords", "_row"]
    return (
        keyed.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(points.columns)
    )


def _split_into_tiles(
    batches: Iterator[pa.RecordBatch], width: int, tile_size: int, carried: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(
        batches, min(tile_size * _TILES_PER_BATCH, _MAX_BATCH_VALUES // width)
    ):
        ids, sizes = batch["id"].to_numpy(), batch["size"].to_numpy()
        coords = to_matrix(batch["coords"], width + carried)
        groups = list(partition_points(coords[:width], tile_size))
        member_coords = [coords[:, group] for group in groups]
        yield pa.record_batch(
            {
                "member_ids": list_column([ids[group] for group in groups]),
                "member_coords": list_column(member_coords),
                "member_sizes": list_column([sizes[group] for group in groups]),
                "low": list_column(
                    [values[:width].min(axis=1) for values in member_coords]
                ),
                "high": list_column(
                    [values[:width].max(axis=1) for values in member_coords]
                ),
                "size": np.array([sizes[group].sum() for group in groups]),
            }
        )


def _build_tiles(
    members: DataFrame, dims: int, width: int, tile_size: int, carried: int = 0
) -> DataFrame:
    split_batches = partial(
        _split_into_tiles, width=width, tile_size=tile_size, carried=carried
    )
    tiles = sort_by_z_order(members, dims).mapInArrow(split_batches, _TILE_SCHEMA)
    return materialize(tiles.withColumn("tile", monotonically_increasing_id()))


def build_index_levels(tiles: DataFrame, dims: int) -> TileIndex:
    """Tile the bounding boxes of ``tiles`` recursively, until at most ``MAX_TOP_BOXES`` are left to collect.

    Searches are evaluated lazily, so ``BATCH_SETTINGS`` are applied as session defaults and are not restored.
    """
    apply_default_config(tiles.sparkSession, BATCH_SETTINGS)
    levels = [tiles]
    while True:
        # Treat each box as a point with twice the dimensions: its low corner, then its high corner.
        corners = concat(F.slice("low", 1, dims), F.slice("high", -dims, dims))
        boxes = levels[0].select(
            col("tile").alias("id"), corners.alias("coords"), "size"
        )
        top = boxes.orderBy("id").limit(MAX_TOP_BOXES + 1).toArrow()
        if top.num_rows <= MAX_TOP_BOXES:
            low, high = np.split(to_matrix(top["coords"].combine_chunks(), 2 * dims), 2)
            return TileIndex(
                dims,
                tiles,
                levels[:-1],
                Boxes(top["id"].to_numpy(), low, high, top["size"].to_numpy()),
            )
        levels.insert(0, _build_tiles(boxes, dims, 2 * dims, TILE_POINTS))


def build_tile_index(
    points: DataFrame, dims: int, at_least: int = 1, carried: int = 0
) -> TileIndex:
    """Build an index over rows of ``id`` and finite ``coords``, targeting a minimum of ``at_least`` points per tile.

    The last ``carried`` values of ``coords`` are a payload: stored with the point, but not part of its position.
    """
    members = points.select(
        col("id").cast("long"), "coords", lit(1).cast("long").alias("size")
    )
    return build_index_levels(
        _build_tiles(members, dims, dims, max(TILE_POINTS, 2 * at_least), carried), dims
    )


def explode_tiles(index: TileIndex) -> DataFrame:
    """Explode tiles into ``id``, ``coords`` and ``copies`` rows. A tile of identical points collapses to one row."""
    coords_sql = ", ".join(
        f"member_coords[{axis} * size(member_ids) + member]"
        for axis in range(index.dims)
    )
    ids_sql = "slice(member_ids, 1, if(low = high, 1, size(member_ids)))"
    return index.tiles.selectExpr(
        f"inline(transform({ids_sql}, (id, member) -> struct(id, array({coords_sql})))) AS (id, coords)",
        "if(low = high, size, 1) AS copies",
    )
