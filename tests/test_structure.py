"""Check dense regions, density clustering and outlier peeling against brute force."""

import numpy as np
import pytest

from outskirts.operators import clusters, components, peeling
from outskirts.queries import grid_sql, structure
from tests import brute_force
from tests.odd_tables import make_edge_case_positions
from tests.support import (
    collect_by_key,
    make_df,
    make_points_df,
    collect_multiset,
    run_sql,
)


def load_plane_points(data_dir):
    ids, x, y = run_sql(data_dir, f"{grid_sql.SPREAD_POINTS} ORDER BY point_id").columns
    return ids.to_numpy(), np.column_stack([x, y])


def test_density_clusters(spark, data_dir):
    assert collect_by_key(
        structure.density_clusters(spark, data_dir)
    ) == brute_force.density_clusters(*load_plane_points(data_dir), 1.0, 3)


def test_outlier_peeling(spark, data_dir):
    assert collect_by_key(
        structure.outlier_peeling(spark, data_dir)
    ) == brute_force.peeling_rounds(*load_plane_points(data_dir), 1.0, 3)


def test_dense_cell_regions(spark, data_dir):
    inliers = run_sql(
        data_dir,
        f"FROM ({grid_sql.CELL_CLASSES}) WHERE cell_class = 'inlier' ORDER BY ALL",
    )
    cells = np.column_stack([inliers["cell_i"], inliers["cell_j"]])
    sizes = inliers["cell_size"].to_numpy()
    labels = brute_force.connected_components(
        np.abs(cells[:, None] - cells).max(axis=2) <= 1
    )
    expected = {
        (*cells[root], (labels == root).sum(), sizes[labels == root].sum()): 1
        for root in set(labels)
    }
    assert collect_multiset(structure.dense_cell_regions(spark, data_dir)) == expected


def test_connected_components_merge_across_multiple_patch_levels(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 5)
    nodes = np.random.default_rng(0).permutation(2000).tolist()
    edges = [
        (nodes[i], nodes[i + 1], i - 1000, i % 7 - 3) for i in range(1999) if i != 1200
    ]
    labels = components.connected_components(
        make_df(
            spark, edges, "node bigint, other_node bigint, cell_i bigint, cell_j bigint"
        ),
        patch_side=4,
    )
    assert collect_by_key(labels) == {
        node: min(component)
        for component in (nodes[:1201], nodes[1201:])
        for node in component
    }


def test_dense_cells_are_connected_only_by_point_pair_within_radius(
    spark, monkeypatch, tiny_slices
):
    monkeypatch.setattr(clusters, "LIGHT_CELL_POINTS", 3)
    rng = np.random.default_rng(0)
    positions = rng.uniform(-6, 6, (70, 2)).repeat(12, axis=0) + rng.uniform(
        0, 0.08, (840, 2)
    )
    result = clusters.density_clusters(make_points_df(spark, positions), 1.0, 3)
    assert collect_by_key(result) == brute_force.density_clusters(
        np.arange(840), positions, 1.0, 3
    )


@pytest.mark.parametrize("min_neighbors", [3, 6])
def test_peeling_propagates_removals_across_patch_boundaries(
    spark, monkeypatch, min_neighbors
):
    monkeypatch.setattr(peeling, "PATCH_RADII", 40)
    positions = np.array(
        make_edge_case_positions(1.0) + [(0.45 * i - 100, -40.0) for i in range(500)]
    )
    expected = brute_force.peeling_rounds(
        np.arange(len(positions)), positions, 1.0, min_neighbors
    )
    assert (
        collect_by_key(
            peeling.peel_outliers(make_points_df(spark, positions), 1.0, min_neighbors)
        )
        == expected
    )
