"""Neighborhood aggregations and joins over the cells of a sparse grid.

The input has one row per non-empty cell: ``cell_i``, ``cell_j`` and ``cell_size``. Work is partitioned into square
patches of cells, so group size stays bounded regardless of how many points a cell contains.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

from outskirts.functions.geometry import CELL_COLUMNS
from outskirts.operators.frames import estimate_expansion_partitions
from outskirts.operators.skew import lookup_join

PATCH_BITS = 6
BAND_BITS = 2
PATCH_OF_CELL = tuple(f"{index} >> {PATCH_BITS}" for index in CELL_COLUMNS)
_PATCH_COLUMNS = ("patch_i", "patch_j")


class Stencil(NamedTuple):
    """An SQL aggregate of ``cell_size`` over the cells at the given offsets from a cell."""

    aggregate: str
    along_i: range
    along_j: Sequence[int]


def square_stencil(reach: int, aggregate: str = "sum") -> Stencil:
    """Return a stencil covering offsets up to ``reach`` on both axes."""
    return Stencil(aggregate, range(-reach, reach + 1), range(-reach, reach + 1))


def disc_stencils(reach: float) -> list[Stencil]:
    """Return disjoint stencils that together cover the cells whose centers are within ``reach`` cell widths."""
    offsets_by_half_width = defaultdict(list)
    for dj in range(-int(reach), int(reach) + 1):
        offsets_by_half_width[int(math.sqrt(reach * reach - dj * dj))].append(dj)
    return [
        Stencil("sum", range(-half_width, half_width + 1), offsets)
        for half_width, offsets in offsets_by_half_width.items()
    ]


def _explode_spans(index_column: str, reach: int, bits: int) -> Column:
    """Generate one row for each span of ``2 ** bits`` indices within ``reach`` of the cell's index."""
    return expr(
        f"explode(sequence(({index_column} - {reach}) >> {bits}, ({index_column} + {reach}) >> {bits}))"
    )


def _replicate_to_patches(cells: DataFrame, reach: int, bits: int) -> DataFrame:
    for index, patch in zip(CELL_COLUMNS, _PATCH_COLUMNS):
        cells = cells.withColumn(patch, _explode_spans(index, reach, bits))
    return cells


def aggregate_stencils(
    cells: DataFrame, by: Sequence[str] = (), **stencils: Stencil
) -> DataFrame:
    """Compute one column per named stencil for each cell, with 0 where the stencil covers only empty cells.

    Cells are shuffled once, into patches with a narrow halo. Each stencil is then aggregated one axis at a time:
    along j with a group-by, and along i with a window. A band of consecutive j values is pivoted into one row, with
    columns for each j (lane), which leaves far fewer rows to sort than one row per cell and offset would.
    """
    reach = max(
        abs(offset)
        for stencil in stencils.values()
        for offset in (*stencil.along_i, *stencil.along_j)
    )
    lanes = range(2**BAND_BITS)
    band_keys = ["band", "share", *_PATCH_COLUMNS, *by]

    def build_j_aggregate(aggregate: str, offsets: Sequence[int], lane: int) -> str:
        return f"{aggregate}(if(lane IN ({', '.join(str(lane + dj) for dj in offsets)}), cell_size, 0))"

    def build_i_window(name: str, stencil: Stencil, lane: int) -> str:
        frame = f"RANGE BETWEEN {-stencil.along_i[0]} PRECEDING AND {stencil.along_i[-1]} FOLLOWING"
        window = f"PARTITION BY {', '.join(f'`{key}`' for key in band_keys)} ORDER BY cell_i {frame}"
        return f"coalesce({stencil.aggregate}({name}_{lane}) OVER ({window}), 0) AS {name}_{lane}"

    agg_exprs = [
        f"{build_j_aggregate('max', [0], lane)} AS cell_size_{lane}" for lane in lanes
    ]
    window_exprs = [f"cell_size_{lane}" for lane in lanes]
    for name, stencil in stencils.items():
        agg_exprs += [
            f"{build_j_aggregate(stencil.aggregate, stencil.along_j, lane)} AS {name}_{lane}"
            for lane in lanes
        ]
        window_exprs += [build_i_window(name, stencil, lane) for lane in lanes]
    value_columns = ["cell_size", *stencils]
    stack_args = ", ".join(
        f"{lane}, " + ", ".join(f"{name}_{lane}" for name in value_columns)
        for lane in lanes
    )

    # Partitioning by a hash lets every later step reuse the shuffle, even when a grouping key is a double.
    # The filters are null-safe so that no null check is pushed down into the cell counts, which other steps may share.
    return (
        _replicate_to_patches(
            cells.select(*by, *CELL_COLUMNS, "cell_size"), reach, PATCH_BITS
        )
        .withColumn("share", F.hash(*by, *_PATCH_COLUMNS))
        .repartition(estimate_expansion_partitions(cells), "share")
        .withColumn("band", _explode_spans("cell_j", reach, BAND_BITS))
        .filter(f"(band >> {PATCH_BITS - BAND_BITS}) <=> patch_j")
        .selectExpr("*", f"int(cell_j - band * {len(lanes)}) AS lane")
        .groupBy(*band_keys, "cell_i")
        .agg(*map(expr, agg_exprs))
        .select(*by, "band", "cell_i", "patch_i", *map(expr, window_exprs))
        .filter(f"(cell_i >> {PATCH_BITS}) <=> patch_i")
        .selectExpr(
            "*",
            f"stack({len(lanes)}, {stack_args}) AS (lane, {', '.join(value_columns)})",
        )
        .filter("cell_size > 0")
        .select(
            *by, "cell_i", expr(f"band * {len(lanes)} + lane AS cell_j"), *value_columns
        )
    )


def join_nearby_cells(
    cells: DataFrame, other_cells: DataFrame, reach: int, how: str = "inner"
) -> DataFrame:
    """Join each cell to the ``other_cells`` within ``reach`` on both axes, prefixing their columns with ``other_``."""
    bits = (2 * reach).bit_length()
    others_with_patch = other_cells.select(
        *(
            shiftright(index, bits).alias(f"other_{patch}")
            for index, patch in zip(CELL_COLUMNS, _PATCH_COLUMNS)
        ),
        *(col(name).alias(f"other_{name}") for name in other_cells.columns),
    )
    conditions = [col(patch) == col(f"other_{patch}") for patch in _PATCH_COLUMNS]
    conditions += [
        F.abs(col(index) - col(f"other_{index}")) <= reach for index in CELL_COLUMNS
    ]
    pairs = _replicate_to_patches(cells, reach, bits).join(
        others_with_patch.hint("merge"), conditions, how
    )
    return pairs.select(
        *cells.columns, *(f"other_{name}" for name in other_cells.columns)
    )


def filter_to_nearby_patches(
    cells: DataFrame, other_cells: DataFrame, reach: int
) -> DataFrame:
    """Filter ``other_cells`` to the patches within ``reach`` of ``cells``, without a shuffle if ``cells`` is small."""
    nearby_patches = (
        _replicate_to_patches(cells, reach, PATCH_BITS)
        .select(*_PATCH_COLUMNS)
        .distinct()
    )
    others_with_patch = other_cells.withColumns(
        {
            patch: shiftright(index, PATCH_BITS)
            for index, patch in zip(CELL_COLUMNS, _PATCH_COLUMNS)
        }
    )
    return lookup_join(
        others_with_patch, nearby_patches, _PATCH_COLUMNS, "left_semi"
    ).select(other_cells.columns)
