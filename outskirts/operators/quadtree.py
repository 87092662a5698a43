"""Partition a grid into square tiles of limited capacity: small in dense regions and large in sparse ones.

A quadtree node at level ``h`` is ``2**h`` cells wide. A tile is the largest node that stays within the capacity, or a
single cell if none does. The fine levels only matter in and next to blocks of cells that exceed the capacity. The other
levels are aggregated from per-block sums, so most cells are processed once rather than at every level.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, sequence, shiftright

from outskirts.functions.geometry import CELL_COLUMNS
from outskirts.operators.frames import sum_by_key, cross_join_params, union_by_name
from outskirts.operators.skew import lookup_join
from outskirts.sources.scratch import materialize
from outskirts.validation import require_integer

TILE_COLUMNS = ("tile_level", "tile_i", "tile_j")
BLOCK_LEVEL = 4
# All neighbors of a point lie within this many cells of it.
MARGIN_CELLS = 3
_BLOCK_COLUMNS = ["block_i", "block_j"]
_MARGIN_OFFSETS = {"own": 0, "low": -MARGIN_CELLS, "high": MARGIN_CELLS}


def _with_block(cells: DataFrame) -> DataFrame:
    return cells.withColumns(
        {
            block: shiftright(cell, BLOCK_LEVEL)
            for block, cell in zip(_BLOCK_COLUMNS, CELL_COLUMNS)
        }
    )


def _compute_margin_extents(cells: DataFrame, level: int) -> DataFrame:
    """Return the indexes of the nodes at ``level`` that contain each cell (``own``) and both ends of its margin."""
    extents = {
        f"{name}_{axis}": col(f"cell_{axis}") + offset
        for name, offset in _MARGIN_OFFSETS.items()
        for axis in "ij"
    }
    return cells.select(
        "cell_size",
        *(shiftright(index, level).alias(name) for name, index in extents.items()),
    )


def _expand_to_levels(extents: DataFrame, levels: range) -> DataFrame:
    """Replicate extents computed at the first of ``levels`` to every level, rescaling their indexes."""
    node_indexes = {
        name: expr(f"shiftright({name}, tile_level - {levels.start})")
        for name in extents.columns
    }
    del node_indexes["cell_size"]
    return cross_join_params(extents, tile_level=levels).withColumns(node_indexes)


class Quadtree:
    """A quadtree built from cell sizes. Its ``tiles``, each with its ``n_points``, are non-empty and never overlap."""

    def __init__(self, cells: DataFrame, capacity: int, top_level: int):
        require_integer("capacity", capacity, at_least=1)
        require_integer("top_level", top_level, at_least=BLOCK_LEVEL)
        if top_level > 62:
            raise ValueError(f"top_level must be at most 62, got {top_level}")
        self._cells = materialize(_with_block(cells))
        coarse = _compute_margin_extents(self._cells, BLOCK_LEVEL)
        coarse = materialize(sum_by_key(coarse, by=coarse.columns[1:]))
        blocks = sum_by_key(
            coarse.select("own_i", "own_j", "cell_size"), by=["own_i", "own_j"]
        )
        blocks_to_refine = cross_join_params(
            blocks.filter(col("cell_size") > capacity),
            step_i=(-1, 0, 1),
            step_j=(-1, 0, 1),
        )
        blocks_to_refine = materialize(
            blocks_to_refine.selectExpr("own_i + step_i", "own_j + step_j")
            .toDF(*_BLOCK_COLUMNS)
            .distinct()
        )
        fine = materialize(
            _compute_margin_extents(
                lookup_join(self._cells, blocks_to_refine, _BLOCK_COLUMNS, "left_semi"),
                0,
            )
        )
        self._fine = _expand_to_levels(fine, range(BLOCK_LEVEL))
        self._coarse, self._blocks = (
            _expand_to_levels(df, range(BLOCK_LEVEL, top_level + 1))
            for df in (coarse, blocks)
        )

        partial_counts = union_by_name(self._fine, self._blocks).select(
            "tile_level", "own_i", "own_j", "cell_size"
        )
        nodes = sum_by_key(
            partial_counts.toDF(*TILE_COLUMNS, "n_points"), by=TILE_COLUMNS
        )
        level = col("tile_level")
        parent_indexes = [shiftright(index, 1) for index in TILE_COLUMNS[1:]]
        parent_size = F.sum("n_points").over(Window.partitionBy(level, *parent_indexes))
        is_tile = ((parent_size > capacity) | (level == top_level)) & (
            (col("n_points") <= capacity) | (level == 0)
        )
        self.tiles = materialize(
            nodes.withColumn("is_tile", is_tile).filter("is_tile").drop("is_tile")
        )

    def with_margins(self) -> DataFrame:
        """Return the tiles with ``n_margin``: the number of points outside each tile that its neighbor search needs."""
        overlaps = union_by_name(self._fine, self._coarse)
        for axis in "ij":
            overlaps = overlaps.withColumn(
                f"tile_{axis}", explode(sequence(f"low_{axis}", f"high_{axis}"))
            )
        grouped_by_tile = lookup_join(
            overlaps.select(*TILE_COLUMNS, "cell_size"), self.tiles, TILE_COLUMNS
        ).groupBy(*TILE_COLUMNS, "n_points")
        return grouped_by_tile.agg(
            (F.sum("cell_size") - col("n_points")).alias("n_margin")
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the tile columns to the output of ``assign_cells``, dropping rows outside the quadtree's cells."""

        def find_containing_tiles(
            nodes: DataFrame, base_level: int, key_columns: tuple[str, ...] | list[str]
        ) -> DataFrame:
            base_nodes = (
                nodes.filter(col("tile_level") == base_level)
                .select("own_i", "own_j")
                .toDF(*key_columns)
            )
            levels = [
                level
                for level in used_levels
                if (level >= BLOCK_LEVEL) == (base_level == BLOCK_LEVEL)
            ] or [base_level]
            ancestor_indexes = {
                tile: expr(f"shiftright({name}, tile_level - {base_level})")
                for tile, name in zip(TILE_COLUMNS[1:], key_columns)
            }
            return lookup_join(
                cross_join_params(base_nodes, tile_level=levels).withColumns(
                    ancestor_indexes
                ),
                self.tiles,
                TILE_COLUMNS,
                "left_semi",
            )

        used_levels = [
            row[0] for row in self.tiles.select("tile_level").distinct().collect()
        ]
        coarse_assignments = self._cells.join(
            find_containing_tiles(self._blocks, BLOCK_LEVEL, _BLOCK_COLUMNS),
            _BLOCK_COLUMNS,
        )
        cell_to_tile = materialize(
            union_by_name(
                find_containing_tiles(self._fine, 0, CELL_COLUMNS), coarse_assignments
            ).select(*CELL_COLUMNS, *TILE_COLUMNS)
        )
        return lookup_join(points, cell_to_tile, CELL_COLUMNS).select(
            *points.columns, *TILE_COLUMNS
        )
