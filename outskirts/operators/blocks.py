"""2D distance join, implemented as an equi-join on square grid blocks."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, count, expr, shiftleft, when, xxhash64

from outskirts.functions.geometry import (
    bucket,
    explode_buckets,
    clique_cell_columns,
    clique_cell_side,
    squared_distance,
)
from outskirts.operators.frames import count_rows, top_n_per_group
from outskirts.operators.skew import SaltingPlan, largest_groups, sample_for_skew

# A block of 3x3 cells is a little over twice the radius wide, so a search circle overlaps at most four blocks.
BLOCK_CELLS = 3


class BlockLayout:
    """A grid of cells whose diagonal equals the radius, combined into blocks, for each ``by`` group."""

    def __init__(
        self, radius: float, by: Sequence[str] = (), block_cells: int = BLOCK_CELLS
    ):
        self.radius = radius
        self.by = list(by)
        self.block_cells = block_cells
        i, j = clique_cell_columns(radius)
        # Together with the group columns, these two columns uniquely identify a cell.
        self._cell = {"_cell": self._key(i, j), "_i": i}
        self._block = self._key(bucket(i, block_cells), bucket(j, block_cells))

    def _key(self, i: Column, j: Column) -> Column:
        """Build one numeric shuffle and sort key. Nearby indexes never collide; distant ones and other groups may."""
        key = shiftleft(i, 32).bitwiseXOR(j)
        return key.bitwiseXOR(xxhash64(*self.by)) if self.by else key

    def sorted_in_blocks(
        self,
        points: DataFrame,
        order_by: Sequence[str],
        sample: DataFrame | None = None,
    ) -> DataFrame:
        """Partition the points by block and salt, and sort each partition by block and ``order_by``.

        See ``pairs`` for ``sample``.
        """
        salting = SaltingPlan(
            largest_groups(
                sample_for_skew(points) if sample is None else sample,
                self._cell["_cell"],
            )
        )
        salted = salting.deal(
            points.withColumns({**self._cell, "_block": self._block}), "_cell"
        )
        return (
            salted.repartition("_block", "_slice")
            .sortWithinPartitions("_block", *order_by)
            .select(points.columns)
        )

    def sparse_rows(self, points: DataFrame, cap: int) -> DataFrame:
        """Return the distinct rows of cells with at most ``cap`` points, with each row's count in ``_copies``.

        Each task emits at most ``cap + 1`` rows per cell, so dense cells are truncated before the shuffle.
        """
        cell_keys = [*self._cell, *self.by]
        top_rows = top_n_per_group(
            points.withColumns(self._cell), max(cap, 0) + 1, ["_i"], cell_keys, "_place"
        )
        with_size = top_rows.withColumn(
            "_size", count("*").over(Window.partitionBy(cell_keys))
        )
        sparse = with_size.filter(col("_size") <= cap)
        return count_rows(sparse, "_copies", [*self._cell, *points.columns]).drop(
            *self._cell
        )

    def mark_crowds(self, points: DataFrame, cap: int) -> DataFrame:
        """Flag points as ``crowded`` if their cell, or salt bucket of a hot cell, holds at least ``cap`` neighbors."""
        with_cell = points.withColumns(self._cell)
        salted = SaltingPlan(largest_groups(sample_for_skew(with_cell), "_cell")).deal(
            with_cell, "_cell"
        )
        is_dense = (
            count("*").over(Window.partitionBy(*self._cell, "_slice", *self.by)) > cap
        )
        return salted.select(*points.columns, is_dense.alias("crowded"))

    def pairs(
        self,
        probes: DataFrame,
        points: DataFrame,
        by_position: bool = False,
        sample: DataFrame | None = None,
    ) -> DataFrame:
        """Join each probe to the points closer than the radius, including itself if it is in ``points``.

        Each point belongs to one block, and each probe is replicated to the blocks its search circle overlaps.
        Point columns are prefixed with ``other_``, and ``squared_distance`` is added. With ``by_position``, points
        at the same position are aggregated into one row, with their count in ``other_points``.

        Both sides of a hot block are salted on the same key, so key collisions between blocks are harmless.
        Detecting hot blocks scans the points; pass their stored ``sample_for_skew`` as ``sample`` to skip the scan.
        """
        salting = SaltingPlan(
            largest_groups(
                sample_for_skew(points) if sample is None else sample, self._block
            )
        )
        salt = None
        if by_position:
            points = count_rows(points, "points", [*self.by, "x", "y"])
            salt = xxhash64("x", "y")
        salted_probes = salting.copy(self._visits(probes), "_block")
        salted_points = salting.deal(
            points.withColumn("_block", self._block), "_block", salt
        )
        join_key = expr("_block ^ shiftleft(_slice, 48)")
        return self._meet(
            *(
                df.withColumn("_block", join_key).drop("_slice")
                for df in (salted_probes, salted_points)
            )
        )

    def broadcast_pairs(self, probes: DataFrame, points: DataFrame) -> DataFrame:
        """Like ``pairs``, but broadcast the probes, which must be few, to avoid shuffling the points."""
        return self._meet(
            broadcast(self._visits(probes)), points.withColumn("_block", self._block)
        )

    def _visits(self, probes: DataFrame) -> DataFrame:
        side = clique_cell_side(self.radius)
        for axis in "xy":
            bounds = (
                bucket(col(axis) + offset, side)
                for offset in (-self.radius, self.radius)
            )
            probes = probes.withColumn(
                f"_block_{axis}", explode_buckets(*bounds, self.block_cells)
            )
        return probes.withColumn(
            "_block", self._key(col("_block_x"), col("_block_y"))
        ).drop("_block_x", "_block_y")

    def _meet(self, probes: DataFrame, points: DataFrame) -> DataFrame:
        others = points.toDF(*(f"other_{name}" for name in points.columns))
        distance = squared_distance(*map(col, ("x", "y", "other_x", "other_y")))
        if self.by:
            # Keep the group columns out of the join key, so Spark can radix sort on a single numeric key.
            same_group = reduce(
                operator.and_,
                (col(name).eqNullSafe(col(f"other_{name}")) for name in self.by),
            )
            distance = when(same_group, distance)
        pairs = others.join(
            probes,
            [
                col("other__block") == col("_block"),
                distance < self.radius * self.radius,
            ],
        )
        return pairs.withColumn("squared_distance", distance).drop(
            "other__block", "_block"
        )
