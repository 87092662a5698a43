"""Test queries on small tables against hand-computed results, independently of the reference SQL."""

import math
from datetime import date, datetime

import pytest

from outskirts.queries import grid, learning, words
from outskirts.sources import tables
from tests.support import (
    collect_by_key,
    get_physical_plan,
    collect_multiset,
    write_tables,
)

NOON = datetime(2025, 3, 3, 12)
CELL_SIDE = 0.02 / (2 * math.sqrt(2))


def make_pickups_at(positions):
    return [
        (pickup_id, 1, "north", x, y, NOON, NOON)
        for pickup_id, (x, y) in enumerate(positions)
    ]


def make_pickups_in_cells(cell_counts):
    """Create pickups just inside each cell's lower-left corner, so they also share a cell on finer grids."""
    return make_pickups_at(
        ((i + 0.01) * CELL_SIDE, (j + 0.01) * CELL_SIDE)
        for (i, j), count in cell_counts.items()
        for _ in range(count)
    )


def test_hotspots_are_local_maxima_with_ties_broken_by_cell_order(spark, tmp_path):
    cell_counts = {(0, 0): 5, (3, 0): 4, (7, 0): 2, (20, 1): 3, (20, 2): 3, (-9, -9): 6}
    result_df = grid.hotspot_cells(
        spark, write_tables(tmp_path, {"pickups": make_pickups_in_cells(cell_counts)})
    )
    assert collect_by_key(result_df) == {
        1: (0, 0, 5, 9),
        2: (-9, -9, 6, 6),
        3: (20, 1, 3, 6),
        4: (7, 0, 2, 2),
    }


def test_grid_refinement_resolves_clusters_near_radius_boundary(spark, tmp_path):
    # The radius is 2.83 cells. One pair of six-point clusters is offset by (2, 0) cells, another by (3, 1), and one point is isolated.
    cell_counts = {(0, 0): 6, (2, 0): 6, (50, 0): 6, (53, 1): 6, (100, 0): 1}
    result_df = grid.grid_refinement(
        spark, write_tables(tmp_path, {"pickups": make_pickups_in_cells(cell_counts)})
    )
    assert collect_by_key(result_df) == {0: (1, 24), 1: (1, 12), 2: (13, 0), 3: (13, 0)}


def test_tuning_selects_smallest_parameters_matching_latest_labels(spark, tmp_path):
    # Pickup 0 is isolated, 1 is 0.015 from a cluster of four, and 2 is in that cluster. A later review corrects the label of 1.
    pickups = make_pickups_at([(5.0, 5.0), (0.015, 0.0), *[(0.0, 0.0)] * 4])
    reviews = [
        (1, 0, True, NOON),
        (2, 1, True, NOON),
        (3, 1, False, NOON),
        (4, 2, False, NOON),
        (5, 2, None, NOON),
    ]
    data_dir = write_tables(tmp_path, {"pickups": pickups, "pickup_reviews": reviews})
    scores = {
        row[:2]: row[2:]
        for row in collect_multiset(learning.tuned_outlier_parameters(spark, data_dir))
    }
    assert scores[0.01, 3] == (1, 1, 0, 2 / 3, False)
    assert scores[0.02, 3] == (1, 0, 0, 1.0, True)
    assert scores[0.04, 3] == (1, 0, 0, 1.0, False)
    assert scores[0.08, 10] == (1, 2, 0, 0.5, False)


@pytest.fixture
def corpus_dir(tmp_path):
    texts = [(3, "a b a"), (3, None), (4, "a  c"), (6, "a c")]
    rows = [
        (doc_id, "web", text, None, datetime(2025, 3, day))
        for doc_id, (day, text) in enumerate(texts)
    ]
    return write_tables(tmp_path, {"corpus_lines": rows})


def test_tf_idf_is_zero_for_word_in_every_document(spark, corpus_dir):
    weights = {
        (doc_id, word): weight
        for doc_id, word, _, _, weight in words.term_weights(
            spark, corpus_dir
        ).collect()
    }
    rare_word_weights = {
        (0, "b"): math.log(3),
        (2, ""): math.log(3),
        (2, "c"): math.log(1.5),
        (3, "c"): math.log(1.5),
    }
    assert weights == pytest.approx(
        {(0, "a"): 0, (2, "a"): 0, (3, "a"): 0, **rare_word_weights}
    )


def test_vocabulary_growth_counts_words_only_on_first_seen_date(spark, corpus_dir):
    expected = {
        date(2025, 3, 3): (2, 3, 2, 2),
        date(2025, 3, 4): (1, 3, 2, 4),
        date(2025, 3, 6): (1, 2, 0, 4),
    }
    assert collect_by_key(words.vocabulary_growth(spark, corpus_dir)) == expected


@pytest.mark.parametrize(
    "small_bytes, shuffles",
    [(1 << 24, 2), (0, 1)],
    ids=["a small table", "a large table"],
)
def test_only_small_text_tables_are_repartitioned_before_counting(
    spark, corpus_dir, monkeypatch, small_bytes, shuffles
):
    monkeypatch.setattr(tables, "SMALL_BYTES_PER_CORE", small_bytes)
    counts_df = words.word_count(spark, corpus_dir)
    assert get_physical_plan(counts_df).count("Exchange") == shuffles
    assert collect_by_key(counts_df) == {"a": 4, "b": 1, "c": 2, "": 1}
