"""Distance joins between probes (query points) and tiled points.

Probes are grouped into small packs. At each index level a pack is split among the bounding boxes that cannot be
pruned for its probes, and is joined with those tiles. A task therefore holds only a few packs and tiles at a time,
regardless of table size, and point pairs are only emitted as rows when they are part of the result.

Probes should come directly from tiles or from ``sort_by_z_order``, so that packs are spatially compact and
deterministic across task retries.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, posexplode, when

from outskirts.functions.arrays import (
    box_distance_bounds,
    partition_points,
    count_below,
    count_true,
    from_matrix,
    kth_smallest,
    list_column,
    rebatch,
    squared_distances,
    to_matrix,
    squared_distance_upper_bounds,
)
from outskirts.functions.geometry import Radius, radius_column
from outskirts.operators.skew import salted_join
from outskirts.operators.tiles import Boxes, TileIndex
from outskirts.validation import require_radius

PROBES_PER_PACK = 1024
NUM_CONES = 4
_LONG_RANGE_FACTOR = 16
_PACK_SCHEMA = "tile bigint, ids array<bigint>, tags array<bigint>, coords array<double>, values array<double>"
_HIT_SCHEMA = "id bigint, tag bigint, other_id bigint, value double"
_PACKS_PER_BATCH = 64
_BOX_PAIRS_AT_ONCE = 1 << 17
_ROWS_PER_BATCH = 16_384
# Initial cone bounds come from a subsample of the nearest tiles within the group that a task reads together.
_TILE_GROUP_SIZE = 1024
_NUM_NEAREST_TILES = 16

BatchFilter = Callable[[pa.RecordBatch], pa.RecordBatch]
ProbeTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class Pack(NamedTuple):
    """A batch of probes, each with one search-specific value such as a distance bound or a count."""

    ids: np.ndarray
    tags: np.ndarray
    coords: np.ndarray
    values: np.ndarray

    def take(self, selector: np.ndarray) -> "Pack":
        return Pack(
            self.ids[selector],
            self.tags[selector],
            self.coords[:, selector],
            self.values[selector],
        )

    def reporting(self, values: np.ndarray) -> "Pack":
        """Return the same probes with ``values`` as their results, dropping the coordinates they no longer need."""
        return Pack(self.ids, self.tags, self.coords[:0], values.astype(float))


class PruningResult(NamedTuple):
    """The result of pruning boxes: values to emit, the pack to forward, and a probe-by-box mask of boxes to visit."""

    reported: Pack
    onward: Pack
    visits: np.ndarray


class SearchStrategy(Protocol):
    """The pruning and scanning steps of an index search. All distances are squared."""

    def horizon(self, pack: Pack, far: np.ndarray, sizes: np.ndarray) -> float:
        """Return the distance beyond which a box can be pruned for every probe in the pack."""

    def judge(
        self, pack: Pack, near: np.ndarray, far: np.ndarray, boxes: Boxes
    ) -> PruningResult:
        """Prune boxes per probe, given the minimum (``near``) and maximum (``far``) probe-to-box distances."""

    def scan(self, pack: Pack, ids: np.ndarray, coords: np.ndarray) -> pa.RecordBatch:
        """Compare a pack with the points of one tile and return the hits."""


def _build_hit_batch(pack: Pack, other_ids: np.ndarray | None = None) -> pa.RecordBatch:
    others = pa.nulls(len(pack.ids), pa.int64()) if other_ids is None else other_ids
    return pa.record_batch(
        [pack.ids, pack.tags, others, pack.values],
        names=["id", "tag", "other_id", "value"],
    )


class _RadiusCountSearch(NamedTuple):
    """Count the points within a radius. A probe's value is its squared radius, and the results are partial counts."""

    enough: float

    def horizon(self, pack, far, sizes):
        return pack.values.max()

    def judge(self, pack, near, far, boxes):
        limits = pack.values[:, None]
        contained = far < limits
        counts = contained @ boxes.sizes.astype(float)
        visits = (near < limits) & ~contained & (counts < self.enough)[:, None]
        return PruningResult(
            pack.reporting(counts).take((counts > 0) | ~visits.any(axis=1)),
            pack,
            visits,
        )

    def scan(self, pack, ids, coords):
        return _build_hit_batch(
            pack.reporting(count_below(pack.coords, coords, pack.values))
        )


class _MultiRadiusCountSearch(NamedTuple):
    """Count the points within each of the squared radii ``limits``, up to the probe's value: its largest unresolved one.

    Each count is tagged with the index of its radius. Count matrices have a row per radius and a column per probe.
    """

    limits: np.ndarray
    enough: float

    def _reports(self, pack: Pack, found: np.ndarray) -> Pack:
        tags, probe_idx = np.nonzero(
            (found > 0) & (self.limits[:, None] <= pack.values)
        )
        return (
            pack.take(probe_idx)._replace(tags=tags).reporting(found[tags, probe_idx])
        )

    def horizon(self, pack, far, sizes):
        return pack.values.max()

    def judge(self, pack, near, far, boxes):
        limits = self.limits[:, None]
        sizes = boxes.sizes.astype(float)
        counts = np.array([(far < limit) @ sizes for limit in self.limits])
        unresolved = (limits <= pack.values) & (counts < self.enough)
        visits = np.zeros(near.shape, bool)
        for limit, is_unresolved in zip(self.limits, unresolved):
            visits |= (near < limit) & (far >= limit) & is_unresolved[:, None]
        # A box visited for one radius is counted there for all unresolved radii, so exclude it to avoid double counting.
        unvisited_counts = np.array(
            [((far < limit) & ~visits) @ sizes for limit in self.limits]
        )
        onward = pack._replace(values=np.where(unresolved, limits, 0).max(axis=0))
        return PruningResult(
            self._reports(pack, np.where(unresolved, unvisited_counts, counts)),
            onward,
            visits,
        )

    def scan(self, pack, ids, coords):
        distances = squared_distances(pack.coords, coords)
        return _build_hit_batch(
            self._reports(
                pack, np.array([count_true(distances < limit) for limit in self.limits])
            )
        )


class _KnnSearch(NamedTuple):
    """Find kNN candidates. A probe's value, which is also emitted, is an upper bound on its k-th nearest distance."""

    k: int
    within: np.ufunc
    stretch: float

    def _tighten(self, bounds, far, sizes):
        return np.minimum(
            bounds, far[..., sizes >= self.k].min(axis=-1, initial=np.inf)
        )

    def horizon(self, pack, far, sizes):
        return self._tighten(pack.values.max(), far, sizes)

    def judge(self, pack, near, far, boxes):
        bounds = self._tighten(pack.values, far, boxes.sizes)
        visits = self.within(near * self.stretch**2, bounds[:, None])
        return PruningResult(
            pack.reporting(bounds), pack._replace(values=bounds), visits
        )

    def scan(self, pack, ids, coords):
        distances = squared_distances(pack.coords, coords)
        matches = self.within(distances, pack.values[:, None])
        if (exceeds_k := count_true(matches) > self.k).any():
            matches[exceeds_k] = (
                distances[exceeds_k]
                <= kth_smallest(distances[exceeds_k], self.k)[:, None]
            )
        probe_idx, point_idx = np.divmod(np.flatnonzero(matches), len(ids))
        return _build_hit_batch(
            pack.take(probe_idx).reporting(distances[probe_idx, point_idx]),
            ids[point_idx],
        )


def _to_cone_coords(
    cone: int, dx: np.ndarray, dy: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert offsets to ``(along, across)``, reflected so that the cone is the region 0 <= across <= along."""
    dx = -dx if cone >= 2 else dx
    return (dy, dx) if cone % 2 else (dx, dy)


class _ConeKnnSearch(NamedTuple):
    """Find the ``k`` nearest points in each cone, and all points within the probe's range.

    A probe's ``coords`` hold its position, its range and a kNN distance bound per cone. Its value is the maximum of
    the range and those bounds. An indexed point's ``coords`` hold its position and its range.
    """

    k: int

    def horizon(self, pack, far, sizes):
        return pack.values.max()

    def judge(self, pack, near, far, boxes):
        visits = near <= pack.values[:, None]
        probe_idx, box_idx = np.nonzero(visits)
        near = near[visits]
        far = far[visits]
        has_k = boxes.sizes[box_idx] >= self.k
        coords = pack.coords.copy()
        offsets = [
            corner[:, box_idx] - coords[:2, probe_idx]
            for corner in (boxes.low, boxes.high)
        ]
        keep = near <= coords[2, probe_idx]
        for cone, bounds in enumerate(coords[-NUM_CONES:]):
            corners = [_to_cone_coords(cone, *offset) for offset in offsets]
            (min_along, min_across), (max_along, max_across) = np.minimum(
                *corners
            ), np.maximum(*corners)
            has_k_in_cone = (
                (min_across >= 0) & (max_across <= min_along) & (min_along > 0) & has_k
            )
            np.minimum.at(bounds, probe_idx[has_k_in_cone], far[has_k_in_cone])
            keep |= (
                (max_across >= 0)
                & (min_across <= max_along)
                & (max_along > 0)
                & (near <= bounds[probe_idx])
            )
        visits[probe_idx, box_idx] = keep
        return PruningResult(
            pack.take(slice(0)),
            pack._replace(coords=coords, values=coords[2:].max(axis=0)),
            visits,
        )

    def tighten(
        self, probes: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probes with tightened cone bounds, pairwise distances, and a mask of pairs in range or bounds."""
        dx, dy = points[:2, None, :] - probes[:2, :, None]
        probes = probes.copy()
        distances = dx * dx + dy * dy
        matches = distances <= probes[2, :, None]
        for cone, bounds in enumerate(probes[-NUM_CONES:]):
            along, across = _to_cone_coords(cone, dx, dy)
            in_cone = (
                (across >= 0)
                & (across <= along)
                & (along > 0)
                & (distances <= bounds[:, None])
            )
            if (exceeds_k := count_true(in_cone) > self.k).any():
                cone_distances = np.where(
                    in_cone[exceeds_k], distances[exceeds_k], np.inf
                )
                bounds[exceeds_k] = kth_smallest(cone_distances.copy(), self.k)
                in_cone[exceeds_k] = cone_distances <= bounds[exceeds_k, None]
            matches |= in_cone
        return probes, distances, matches

    def scan(self, pack, ids, coords):
        _, distances, matches = self.tighten(pack.coords, coords)
        probe_idx, point_idx = np.divmod(np.flatnonzero(matches), len(ids))
        costs = np.maximum(
            distances[probe_idx, point_idx],
            np.maximum(pack.coords[2, probe_idx], coords[2, point_idx]),
        )
        min_ids = np.minimum(pack.ids[probe_idx], ids[point_idx])
        max_ids = np.maximum(pack.ids[probe_idx], ids[point_idx])
        return _build_hit_batch(
            Pack(min_ids, pack.tags[probe_idx], coords[:0], costs), max_ids
        )


class _GreedySearch(NamedTuple):
    """Descend into only the closest box at each level, and emit the k-th nearest distance within the final tile."""

    k: int

    def horizon(self, pack, far, sizes):
        return far.min()

    def judge(self, pack, near, far, boxes):
        closest = np.where(near == near.min(axis=1, keepdims=True), far, np.inf).argmin(
            axis=1
        )
        return PruningResult(
            pack.take(slice(0)), pack, closest[:, None] == np.arange(len(boxes.sizes))
        )

    def scan(self, pack, ids, coords):
        return _build_hit_batch(
            pack.reporting(kth_smallest(squared_distances(pack.coords, coords), self.k))
        )


def _iter_array_rows(
    batches: Iterable[pa.RecordBatch], *names: str
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the named list columns row by row as NumPy arrays. A null list becomes an empty array."""
    for batch in batches:
        columns = [
            (batch[name].values.to_numpy(), batch[name].offsets.to_pylist())
            for name in names
        ]
        for row in range(batch.num_rows):
            yield tuple(
                values[offsets[row] : offsets[row + 1]] for values, offsets in columns
            )


def _deserialize_packs(
    batches: Iterable[pa.RecordBatch], *tile_columns: str
) -> Iterator[tuple]:
    for ids, tags, coords, values, *tile_arrays in _iter_array_rows(
        batches, *Pack._fields, *tile_columns
    ):
        yield Pack(ids, tags, coords.reshape(-1, len(ids)), values), *tile_arrays


def _serialize_packs(
    routed_packs: Iterator[tuple[int, Pack]],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(routed_packs, _PACKS_PER_BATCH)):
        tile_ids, packs = zip(*chunk)
        yield pa.record_batch(
            [np.array(tile_ids), *map(list_column, zip(*packs))],
            names=["tile", *Pack._fields],
        )


def _split_into_packs(probes: Pack, dims: int) -> Iterator[Pack]:
    """Group nearby probes into packs. Probes with a search range far above the median are packed separately."""
    is_long_range = probes.values > _LONG_RANGE_FACTOR * np.median(probes.values)
    for flag in np.unique(is_long_range):
        group = probes.take(is_long_range == flag)
        yield from map(
            group.take, partition_points(group.coords[:dims], PROBES_PER_PACK)
        )


def _route_as_passthrough(pack: Pack) -> tuple[int, Pack]:
    """Give results a negative join key so they pass through the left joins unmatched. The key varies to avoid skew."""
    return -1 - (int(pack.ids[0]) & 0xFFFFFFFF), pack


def _prune_boxes(search: SearchStrategy, pack: Pack, boxes: Boxes) -> PruningResult:
    """Prune boxes for a pack, splitting it recursively when needed to keep the probe-by-box matrices small."""
    n_probes = len(pack.ids)
    if n_probes == 1 or n_probes * len(boxes.sizes) <= _BOX_PAIRS_AT_ONCE:
        positions = pack.coords[: len(boxes.low)]
        return search.judge(
            pack,
            *box_distance_bounds(positions, positions, boxes.low, boxes.high),
            boxes,
        )
    halves = slice(n_probes // 2), slice(n_probes // 2, None)
    *packs, visits = zip(
        *(_prune_boxes(search, pack.take(half), boxes) for half in halves)
    )
    return PruningResult(
        *(Pack(*map(np.hstack, zip(*parts))) for parts in packs), np.vstack(visits)
    )


def _route_pack(
    search: SearchStrategy, pack: Pack, boxes: Boxes
) -> Iterator[tuple[int, Pack]]:
    positions = pack.coords[: len(boxes.low)]
    extent = positions.min(axis=1, keepdims=True), positions.max(axis=1, keepdims=True)
    (near,), (far,) = box_distance_bounds(*extent, boxes.low, boxes.high)
    boxes = boxes.take(near <= search.horizon(pack, far, boxes.sizes))
    reported, onward, visits = _prune_boxes(search, pack, boxes)
    if len(reported.ids):
        yield _route_as_passthrough(reported)
    for box_idx in np.flatnonzero(visits.any(axis=0)):
        yield boxes.tiles[box_idx], onward.take(np.flatnonzero(visits[:, box_idx]))


def _set_out(
    search: SearchStrategy,
    index: TileIndex,
    rows: DataFrame,
    to_probes: ProbeTransform = iter,
) -> DataFrame:
    """Pack probes and route them to the top-level boxes. ``rows`` must have the ``Pack`` columns after ``to_probes``.

    ``to_probes`` runs in the worker that does the packing, since each extra Python step in a task needs its own process.
    """
    dims, top_boxes = index.dims, index.top

    def route_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Pack]]:
        for batch in rebatch(to_probes(batches), _ROWS_PER_BATCH):
            ids, tags, coords, values = batch.columns
            probes = Pack(
                ids.to_numpy(),
                tags.to_numpy(),
                to_matrix(coords, len(coords[0])),
                values.to_numpy(),
            )
            for pack in _split_into_packs(probes, dims):
                yield from _route_pack(search, pack, top_boxes)

    return rows.mapInArrow(
        lambda batches: _serialize_packs(route_probes(batches)), _PACK_SCHEMA
    )


def _traverse_index(
    search: SearchStrategy,
    index: TileIndex,
    packs: DataFrame,
    sample_packs: DataFrame | None = None,
    sieve: BatchFilter = lambda hits: hits,
) -> DataFrame:
    """Traverse the index top-down and return the hits, plus values emitted during pruning with a null ``other_id``."""
    dims = index.dims

    def route_to_children(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, Pack]]:
        for pack, tile_ids, corners, sizes in _deserialize_packs(
            batches, "member_ids", "member_coords", "member_sizes"
        ):
            if len(tile_ids):
                yield from _route_pack(
                    search, pack, Boxes(tile_ids, *corners.reshape(2, dims, -1), sizes)
                )
            else:
                yield _route_as_passthrough(pack)

    def scan_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pack, ids, coords in _deserialize_packs(
            batches, "member_ids", "member_coords"
        ):
            yield (
                search.scan(pack, ids, coords.reshape(-1, len(ids)))
                if len(ids)
                else _build_hit_batch(pack)
            )

    def descend_level(joined: DataFrame) -> DataFrame:
        return joined.mapInArrow(
            lambda batches: _serialize_packs(route_to_children(batches)), _PACK_SCHEMA
        )

    def join_tiles(
        packs: DataFrame, sample_packs: DataFrame | None, tiles: DataFrame
    ) -> DataFrame:
        if sample_packs is None:
            return packs.join(tiles, "tile", "left")
        return salted_join(
            packs,
            tiles,
            ["tile"],
            "left",
            sample=sample_packs.select("tile", explode("ids")),
        )

    # Route the sample through the index as well, to detect the hot tiles that need salting at each level.
    for level in index.upper_levels:
        # Force a sort-merge join: a broadcast would chain the levels in one task, with a Python worker for each.
        boxes = level.select(
            "tile", "member_ids", "member_coords", "member_sizes"
        ).hint("merge")
        packs = descend_level(join_tiles(packs, sample_packs, boxes))
        sample_packs = (
            None
            if sample_packs is None
            else descend_level(join_tiles(sample_packs, None, boxes))
        )
    joined = join_tiles(
        packs, sample_packs, index.tiles.select("tile", "member_ids", "member_coords")
    )
    return joined.mapInArrow(
        lambda batches: map(sieve, rebatch(scan_tiles(batches), _ROWS_PER_BATCH)),
        _HIT_SCHEMA,
    )


def _run(
    search: SearchStrategy,
    index: TileIndex,
    probes: DataFrame,
    value: Column,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Run a search with ``value`` as each probe's initial value. A ``sample`` of the probes enables skew handling."""

    def to_packs(rows: DataFrame) -> DataFrame:
        tag = col("tag") if "tag" in rows.columns else lit(0)
        probe_rows = rows.select(
            col("id").cast("long"), tag.cast("long"), "coords", value.cast("double")
        )
        return _set_out(search, index, probe_rows.toDF(*Pack._fields))

    return _traverse_index(
        search, index, to_packs(probes), None if sample is None else to_packs(sample)
    )


def _compute_local_bounds(
    batches: Iterator[pa.RecordBatch], dims: int, k: int, at_least: float
) -> Iterator[pa.RecordBatch]:
    for ids, flat_coords in _iter_array_rows(batches, "member_ids", "member_coords"):
        coords = flat_coords.reshape(dims, -1)
        bounds = kth_smallest(squared_distance_upper_bounds(coords), k)
        ids, tags, coords, bounds = Pack(ids, np.zeros_like(ids), coords, bounds).take(
            bounds >= at_least
        )
        yield pa.record_batch(
            {"id": ids, "tag": tags, "coords": from_matrix(coords), "bound": bounds}
        )


def compute_local_knn_bounds(
    index: TileIndex, k: int, at_least: float = 0.0
) -> DataFrame:
    """Return the tiled points with a ``bound``: a squared distance that contains ``k`` points, including the point itself.

    Bounds are computed within each tile, without a shuffle. Points with a bound below ``at_least`` are dropped, so
    passing the squared radius keeps only those that may have fewer than ``k - 1`` neighbors.
    """
    compute_bounds = partial(
        _compute_local_bounds, dims=index.dims, k=k, at_least=at_least
    )
    probes = index.tiles.select("member_ids", "member_coords").mapInArrow(
        lambda batches: rebatch(compute_bounds(batches), _ROWS_PER_BATCH),
        "id bigint, tag bigint, coords array<double>, bound double",
    )
    return probes.drop("tag")


def compute_greedy_knn_bounds(
    index: TileIndex, probes: DataFrame, k: int = 1
) -> DataFrame:
    """Return a ``bound`` containing ``k`` points for the ``id`` of each unindexed probe. The index must not be empty."""
    return _run(_GreedySearch(k), index, probes, lit(math.inf)).select(
        "id", col("value").alias("bound")
    )


def _count_at_radii(
    index: TileIndex,
    probes: DataFrame,
    radii: Sequence[float],
    enough: float,
    sample: DataFrame | None,
) -> DataFrame:
    for radius in radii:
        require_radius(radius)
    limits = [float(radius) * float(radius) for radius in radii]
    max_limit = coalesce(
        *(when(col("bound") >= limit, limit) for limit in sorted(limits, reverse=True)),
        lit(0),
    )
    hits = _run(
        _MultiRadiusCountSearch(np.array(limits), enough),
        index,
        probes,
        max_limit,
        sample,
    )
    # Pivot to one column per radius, so that a probe's counts are shuffled as a single row.
    names = [f"found_{tag}" for tag in range(len(radii))]
    count = col("value").cast("long")
    sums = (
        F.sum(when(col("tag") == tag, count)).alias(name)
        for tag, name in enumerate(names)
    )
    return (
        hits.groupBy("id")
        .agg(*sums)
        .select("id", posexplode(array(names)).alias("tag", "found"))
        .dropna()
    )


def count_within_radius(
    index: TileIndex,
    probes: DataFrame,
    radius: Radius | Sequence[float],
    enough: float = math.inf,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Count the points strictly within the radius as ``found``, per probe ``id`` and ``tag``, including self-matches.

    Probes must have ``coords``; ``tag`` is optional. A box entirely within a probe's radius is counted without being
    scanned. Counts below ``enough`` are exact; others may terminate early, at ``enough`` or more. Probes from another
    table may be dense where the points are sparse; pass their ``sample_for_skew`` as ``sample`` to salt hot tiles.

    Given a list of radii, a probe traverses the index once and is counted at each radius whose square is at most its
    ``bound``. The ``tag`` of a count is then the index of its radius in the list, and zero counts are omitted.
    """
    if isinstance(radius, Sequence):
        return _count_at_radii(index, probes, radius, enough, sample)
    hits = _run(
        _RadiusCountSearch(enough),
        index,
        probes,
        radius_column(radius) * radius_column(radius),
        sample,
    )
    return hits.groupBy("id", "tag").agg(
        F.sum(col("value").cast("long")).alias("found")
    )


def find_knn_candidates(
    index: TileIndex,
    probes: DataFrame,
    k: int,
    with_ties: bool,
    stretch: float = 1.0,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Return ``id``, ``tag``, ``other_id`` and ``squared_distance`` rows covering each probe's ``k`` nearest points.

    A probe starts with a ``bound``, which may be infinite, and tightens it with every box of at least ``k`` points
    that it encounters. Each intermediate bound is emitted as a row with a null ``other_id``. Points exactly at the
    bound are only included if ``with_ties`` is set; otherwise boxes of duplicates at that distance are never scanned.
    A ``stretch`` above 1 makes the search approximate by also pruning boxes that could not reduce the distance by
    more than that factor. For ``sample``, see ``count_within_radius``.
    """
    search = _KnnSearch(k, np.less_equal if with_ties else np.less, stretch)
    return _run(search, index, probes, col("bound"), sample).withColumnRenamed(
        "value", "squared_distance"
    )


def find_all_knn_candidates(
    index: TileIndex, k: int, with_ties: bool, stretch: float = 1.0
) -> DataFrame:
    """Like ``find_knn_candidates`` for all tiled points, with the initial bounds of ``compute_local_knn_bounds``."""
    search = _KnnSearch(k, np.less_equal if with_ties else np.less, stretch)
    compute_bounds = partial(_compute_local_bounds, dims=index.dims, k=k, at_least=0.0)
    packs = _set_out(
        search, index, index.tiles.select("member_ids", "member_coords"), compute_bounds
    )
    return _traverse_index(search, index, packs).withColumnRenamed(
        "value", "squared_distance"
    )


def find_knn_in_cones(index: TileIndex, k: int, sieve: BatchFilter) -> DataFrame:
    """Return edges covering each tiled point's ``k`` nearest per cone, with ties, and all points within its range.

    The points are 2D and each stores its range, a squared distance. The cones are the four 45-degree sectors above a
    point, so of any two points at different positions one lies in a cone of the other. An edge has the lower ``id``,
    the ``other_id``, the ``tile`` of one endpoint, and a ``cost``: the maximum of its squared length and both ranges.
    The ``sieve`` filter is applied to each batch of edges within the task that produces it.
    """
    search = _ConeKnnSearch(k)

    def compute_group_bounds(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tiles = [
            (ids, flat.reshape(3, -1))
            for ids, flat in _iter_array_rows([batch], "member_ids", "member_coords")
        ]
        representatives = np.column_stack([coords[:2, 0] for _, coords in tiles])
        centroids = np.column_stack([coords[:2].mean(axis=1) for _, coords in tiles])
        for tile_id, centroid, (ids, coords) in zip(
            batch["tile"].to_pylist(), centroids.T, tiles
        ):
            nearest_tiles = squared_distances(centroid[:, None], centroids)[
                0
            ].argsort()[:_NUM_NEAREST_TILES]
            probes = np.vstack([coords, np.full((NUM_CONES, len(ids)), np.inf)])
            for points in (
                coords,
                np.hstack(
                    [tiles[i][1][:, ::_NUM_NEAREST_TILES] for i in nearest_tiles]
                ),
            ):
                probes = search.tighten(probes, points)[0]
            if (unbounded := np.isinf(probes).any(axis=0)).any():
                probes[:, unbounded] = search.tighten(
                    probes[:, unbounded], representatives
                )[0]
            tags = np.full(len(ids), tile_id)
            bounds = probes[2:].max(axis=0)
            yield pa.record_batch(
                {"id": ids, "tag": tags, "coords": from_matrix(probes), "bound": bounds}
            )

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _TILE_GROUP_SIZE):
            yield from compute_group_bounds(batch)

    packs = _set_out(
        search,
        index,
        index.tiles.select("tile", "member_ids", "member_coords"),
        compute_bounds,
    )
    return _traverse_index(search, index, packs, sieve=sieve).toDF(
        "id", "tile", "other_id", "cost"
    )
