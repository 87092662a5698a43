"""Compare each query with its DuckDB reference SQL on the standard, edge-case and empty tables."""

import pytest

from outskirts.queries import (
    exact,
    exact_sql,
    files,
    files_sql,
    grid,
    grid_sql,
    learning,
    learning_sql,
    live,
    live_sql,
    nearest,
    nearest_sql,
    structure,
    structure_sql,
    upkeep,
    upkeep_sql,
    vectors,
    vectors_sql,
    words,
    words_sql,
)
from tests.support import assert_tables_equal, get_physical_plan, run_sql

REFERENCE_SQL_BY_QUERY = {
    files.outlier_report: files_sql.OUTLIER_REPORT,
    files.approx_outlier_report: files_sql.APPROX_OUTLIER_REPORT,
    files.exact_outlier_report: files_sql.EXACT_OUTLIER_REPORT,
    files.corpus_report: files_sql.CORPUS_REPORT,
    files.outlier_run_batch: files_sql.OUTLIER_RUN_BATCH,
    files.point_file_ingest: files_sql.POINT_FILE_INGEST,
    files.point_file_validation: files_sql.POINT_FILE_VALIDATION,
    files.point_file_export: files_sql.POINT_FILE_EXPORT,
    files.document_file_scan: files_sql.DOCUMENT_FILE_SCAN,
    grid.point_count: grid_sql.POINT_COUNT,
    grid.spread_points: grid_sql.SPREAD_POINTS,
    grid.point_set_profile: grid_sql.POINT_SET_PROFILE,
    grid.point_cells: grid_sql.POINT_CELLS,
    grid.cell_sizes: grid_sql.CELL_SIZES,
    grid.cell_neighborhoods: grid_sql.CELL_NEIGHBORHOODS,
    grid.cell_classes: grid_sql.CELL_CLASSES,
    grid.approx_outlier_totals: grid_sql.APPROX_OUTLIER_TOTALS,
    grid.suspect_points: grid_sql.SUSPECT_POINTS,
    grid.smallest_cells: grid_sql.SMALLEST_CELLS,
    grid.hotspot_cells: grid_sql.HOTSPOT_CELLS,
    grid.approx_parameter_sweep: grid_sql.APPROX_PARAMETER_SWEEP,
    grid.grid_refinement: grid_sql.GRID_REFINEMENT,
    exact.exact_outliers: exact_sql.EXACT_OUTLIERS,
    exact.exact_outlier_count: exact_sql.EXACT_OUTLIER_COUNT,
    exact.top_outliers: exact_sql.TOP_OUTLIERS,
    exact.neighbor_counts_capped: exact_sql.NEIGHBOR_COUNTS_CAPPED,
    exact.neighbor_pairs: exact_sql.NEIGHBOR_PAIRS,
    exact.neighbor_count_distribution: exact_sql.NEIGHBOR_COUNT_DISTRIBUTION,
    exact.exact_parameter_sweep: exact_sql.EXACT_PARAMETER_SWEEP,
    exact.grid_exact_audit: exact_sql.GRID_EXACT_AUDIT,
    exact.outliers_within_fleet: exact_sql.OUTLIERS_WITHIN_FLEET,
    exact.spacetime_outliers: exact_sql.SPACETIME_OUTLIERS,
    exact.probe_novelty: exact_sql.PROBE_NOVELTY,
    exact.device_outlier_rates: exact_sql.DEVICE_OUTLIER_RATES,
    nearest.knn_distances: nearest_sql.KNN_DISTANCES,
    nearest.top_knn_outliers: nearest_sql.TOP_KNN_OUTLIERS,
    nearest.radius_for_outlier_share: nearest_sql.RADIUS_FOR_OUTLIER_SHARE,
    nearest.nearest_inlier: nearest_sql.NEAREST_INLIER,
    nearest.local_outlier_factor: nearest_sql.LOCAL_OUTLIER_FACTOR,
    structure.balanced_point_tiles: structure_sql.BALANCED_POINT_TILES,
    vectors.vector_gap_filling: vectors_sql.FILLED_VECTORS,
    vectors.vector_outliers: vectors_sql.VECTOR_OUTLIERS,
    vectors.vector_outlier_explanations: vectors_sql.VECTOR_OUTLIER_EXPLANATIONS,
    vectors.embedding_outliers: vectors_sql.EMBEDDING_OUTLIERS,
    learning.tuned_outlier_parameters: learning_sql.TUNED_OUTLIER_PARAMETERS,
    words.document_count: words_sql.DOCUMENT_COUNT,
    words.tokens: words_sql.TOKENS,
    words.term_counts: words_sql.TERM_COUNTS,
    words.word_count: words_sql.WORD_COUNT,
    words.word_count_map_salt: words_sql.WORD_COUNT,
    words.word_count_group_salt: words_sql.WORD_COUNT,
    words.word_count_partition: words_sql.WORD_COUNT,
    words.distinct_words: words_sql.DISTINCT_WORDS,
    words.average_word_length: words_sql.AVERAGE_WORD_LENGTH,
    words.word_length_distribution: words_sql.WORD_LENGTH_DISTRIBUTION,
    words.top_words_by_source: words_sql.TOP_WORDS_BY_SOURCE,
    words.vocabulary_by_source: words_sql.VOCABULARY_BY_SOURCE,
    words.vocabulary_growth: words_sql.VOCABULARY_GROWTH,
    words.word_bursts: words_sql.WORD_BURSTS,
    words.word_collocations: words_sql.WORD_COLLOCATIONS,
    words.term_weights: words_sql.TERM_WEIGHTS,
    words.document_shape_outliers: words_sql.DOCUMENT_SHAPE_OUTLIERS,
    upkeep.outlier_removal: upkeep_sql.OUTLIER_REMOVAL,
    upkeep.device_track_repair: upkeep_sql.REPAIRED_TRACKS,
    upkeep.edited_points: upkeep_sql.EDITED_POINTS,
    upkeep.cell_size_merge: upkeep_sql.CELL_SIZE_MERGE,
    upkeep.outlier_status_changes: upkeep_sql.OUTLIER_STATUS_CHANGES,
    upkeep.word_count_merge: upkeep_sql.WORD_COUNT_MERGE,
    live.stream_point_ingest: live_sql.FILE_TOTALS,
    live.stream_cell_sizes: live_sql.DISTINCT_CELL_SIZES,
    live.stream_daily_outlier_totals: live_sql.DAILY_OUTLIER_TOTALS,
    live.stream_sliding_outliers: live_sql.SLIDING_OUTLIERS,
    live.stream_probe_alerts: live_sql.PROBE_ALERTS,
    live.stream_word_count: live_sql.WORDS_FIRST_SEEN,
    live.stream_hourly_vocabulary: live_sql.HOURLY_VOCABULARY,
}

SLICING_QUERIES = [
    files.outlier_report,
    files.outlier_run_batch,
    grid.suspect_points,
    exact.neighbor_counts_capped,
    exact.neighbor_pairs,
    exact.outliers_within_fleet,
    exact.spacetime_outliers,
    words.term_weights,
    words.word_collocations,
]

TILING_QUERIES = [
    exact.neighbor_count_distribution,
    exact.exact_parameter_sweep,
    exact.probe_novelty,
    nearest.knn_distances,
    nearest.top_knn_outliers,
    nearest.nearest_inlier,
    nearest.local_outlier_factor,
    vectors.vector_outlier_explanations,
]


def name_of(query):
    return query.__name__


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY, ids=name_of)
def test_query_matches_reference_sql(spark, data_dir, query):
    result = query(spark, data_dir)
    assert_tables_equal(result, run_sql(data_dir, REFERENCE_SQL_BY_QUERY[query]))
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in get_physical_plan(result)


@pytest.mark.parametrize("query", SLICING_QUERIES, ids=name_of)
def test_salting_hot_keys_does_not_change_results(spark, odd_dir, tiny_slices, query):
    assert_tables_equal(
        query(spark, odd_dir), run_sql(odd_dir, REFERENCE_SQL_BY_QUERY[query])
    )


@pytest.mark.parametrize("query", TILING_QUERIES, ids=name_of)
def test_deeper_tile_index_does_not_change_results(spark, odd_dir, tiny_tiles, query):
    assert_tables_equal(
        query(spark, odd_dir), run_sql(odd_dir, REFERENCE_SQL_BY_QUERY[query])
    )
