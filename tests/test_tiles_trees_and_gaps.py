"""Test map tiling, the density tree and vector imputation against brute-force references."""

from collections import Counter

import numpy as np
import pytest

from outskirts.operators import hierarchy, spanning
from outskirts.operators.hierarchy import build_density_tree
from outskirts.plans import cleaning, summaries
from outskirts.queries import structure
from outskirts.sources.runs import find_latest_complete_run
from outskirts.sources.tables import SCHEMAS
from tests.support import collect_by_key, make_df, make_points_df, collect_multiset
from tests.test_structure import load_plane_points


def test_tile_assignments_and_margin_counts_match_brute_force(
    spark, tmp_path, tiny_slices
):
    rng = np.random.default_rng(0)
    positions = np.vstack(
        [
            rng.normal(0, 3, (500, 2)),
            rng.normal(-40, 25, (200, 2)),
            [(5, 5)] * 50,
            [(9e8, -9e8)],
        ]
    )
    tiles_df = summaries.write_points_by_tile(
        make_points_df(spark, positions), 1.0, 12, top_level=20, folder=str(tmp_path)
    )
    cells = (positions / (1 / (2 * np.sqrt(2)))).astype(int) - (positions < 0)

    def find_tile(cell):
        level = max(
            (
                shift
                for shift in range(21)
                if (cells >> shift == cell >> shift).all(axis=1).sum() <= 12
            ),
            default=0,
        )
        return level, *(cell >> level)

    def count_with_margin(level, *tile_coords):
        min_cell = np.array(tile_coords) << level
        return (
            ((cells >= min_cell - 3) & (cells < min_cell + 2**level + 3))
            .all(axis=1)
            .sum()
        )

    expected_tiles = list(map(find_tile, cells))
    assert collect_multiset(tiles_df) == {
        (*tile, n, count_with_margin(*tile) - n): 1
        for tile, n in Counter(expected_tiles).items()
    }
    stored_df = spark.read.parquet(f"{tmp_path}/points").select(
        "point_id", "tile_level", "tile_i", "tile_j"
    )
    assert collect_by_key(stored_df) == dict(enumerate(expected_tiles))


def reference_spanning_tree(ids, positions, min_neighbors):
    """Run Kruskal's algorithm over all pairs, weighted by squared mutual reachability distance. IDs must be ascending."""
    if len(ids) <= min_neighbors:
        return set()
    sq_distances = np.square(positions[:, None] - positions).sum(axis=2)
    sq_core_distances = np.sort(sq_distances)[:, min_neighbors]
    src, dst = np.triu_indices(len(ids), 1)
    costs = np.maximum(
        sq_distances, np.maximum.outer(sq_core_distances, sq_core_distances)
    )[src, dst]
    components, edges = np.arange(len(ids)), set()
    for edge in np.argsort(costs, kind="stable"):
        if components[src[edge]] != components[dst[edge]]:
            components[components == components[src[edge]]] = components[dst[edge]]
            edges.add((costs[edge], ids[src[edge]], ids[dst[edge]]))
    return edges


def test_density_hierarchy_matches_brute_force(spark, data_dir):
    expected = {
        (src, dst, np.sqrt(cost)): 1
        for cost, src, dst in reference_spanning_tree(*load_plane_points(data_dir), 3)
    }
    assert collect_multiset(structure.density_hierarchy(spark, data_dir)) == expected


@pytest.mark.parametrize("min_neighbors", [1, 5])
def test_graph_contraction_handles_ties_duplicates_and_distant_clusters(
    spark, monkeypatch, tiny_tiles, min_neighbors
):
    monkeypatch.setattr(spanning, "LINKS_PER_TASK", 150)
    rng = np.random.default_rng(min_neighbors)
    clusters = [
        rng.integers(0, 14, (250, 2)),
        rng.normal(300, 5, (80, 2)),
        [(-900, 7)] * 30,
        rng.normal(0, 1e5, (9, 2)),
    ]
    positions = rng.permutation(np.vstack(clusters))
    tree_df = build_density_tree(
        make_points_df(spark, positions), "point_id", min_neighbors
    )
    assert collect_multiset(tree_df) == Counter(
        reference_spanning_tree(range(len(positions)), positions, min_neighbors)
    )


def test_tasks_emit_few_candidate_edges_per_point(spark, monkeypatch):
    edge_counts = []

    def spy_minimum_spanning_forest(edges_df):
        edge_counts.append(edges_df.count())
        return spanning.minimum_spanning_forest(edges_df)

    monkeypatch.setattr(
        hierarchy, "minimum_spanning_forest", spy_minimum_spanning_forest
    )
    positions = np.random.default_rng(0).uniform(0, 100, (20_000, 2))
    assert (
        build_density_tree(make_points_df(spark, positions), "point_id", 3).count()
        == len(positions) - 1
    )
    assert edge_counts[0] < 3 * len(positions)


@pytest.mark.parametrize("patch", ["0", "id div 40", "hash(id, other_id) % 5"])
def test_spanning_forest_is_independent_of_patch_assignment(spark, patch):
    rng = np.random.default_rng(0)
    ids = rng.integers(0, 400, 1500)
    edges = np.column_stack(
        [rng.integers(0, 5, 1500), ids, ids + rng.integers(-6, 7, 1500)]
    ).tolist()
    components, expected = {node: node for node in range(-6, 406)}, Counter()
    for cost, src, dst in sorted(
        (cost, *sorted(endpoints)) for cost, *endpoints in edges
    ):
        if components[src] != components[dst]:
            components = {
                node: components[dst] if component == components[src] else component
                for node, component in components.items()
            }
            expected[cost, src, dst] = 1
    edges_df = make_df(
        spark, edges, "cost double, id bigint, other_id bigint"
    ).selectExpr("*", f"{patch} AS patch")
    assert collect_multiset(spanning.minimum_spanning_forest(edges_df)) == expected


def test_density_tree_is_empty_with_too_few_points(spark):
    assert build_density_tree(
        make_points_df(spark, [(0, 0), (0, 0), (1, 1)]), "point_id", 3
    ).isEmpty()


def test_imputation_handles_ties_and_quarantines_invalid_rows_unchanged(
    spark, tmp_path, tiny_tiles
):
    rng = np.random.default_rng(0)
    vectors = rng.integers(0, 4, (400, 3)).astype(float)
    vectors[:100] = 0
    vectors[300:][rng.random((100, 3)) < 0.4] = np.inf
    rows = [*enumerate(vectors.tolist()), (400, None), (401, [1.0, 2.0])]
    imputed_df = cleaning.impute_vectors(
        make_df(spark, rows, SCHEMAS["feature_vectors"]),
        "vector_id",
        "coords",
        3,
        n_donors=4,
        folder=str(tmp_path),
    )
    complete_ids = np.flatnonzero(np.isfinite(vectors).all(axis=1))
    expected = {}
    for key, (vector, is_finite) in enumerate(zip(vectors, np.isfinite(vectors))):
        donor_ids = complete_ids[
            np.argsort(
                np.square(vectors[complete_ids] - vector)[:, is_finite].sum(axis=1),
                kind="stable",
            )[:4]
        ]
        coords = np.where(
            is_finite, vector, np.median(vectors[donor_ids], axis=0)
        ).tolist()
        if is_finite.any():
            expected[key] = (
                coords,
                (~is_finite).sum(),
                [] if is_finite.all() else donor_ids.tolist(),
            )
    assert collect_by_key(imputed_df) == expected
    quarantine_df = spark.read.parquet(
        f"{find_latest_complete_run(spark, str(tmp_path), *cleaning.IMPUTATION_TABLES)}/quarantine"
    )
    assert collect_by_key(quarantine_df) == {
        key: coords for key, coords in rows if key not in expected
    }


def test_imputation_quarantines_incomplete_rows_with_too_few_donors(spark, tmp_path):
    vectors_df = make_df(
        spark, [(1, [1.0, 2.0]), (2, [1.0, None])], SCHEMAS["feature_vectors"]
    )
    assert collect_by_key(
        cleaning.impute_vectors(vectors_df, "vector_id", "coords", 2, 3, str(tmp_path))
    ).keys() == {1}
    assert collect_by_key(spark.read.parquet(f"{tmp_path}/run=1/quarantine")) == {
        2: [1.0, None]
    }
