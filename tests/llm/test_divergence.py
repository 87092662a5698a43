"""Test source divergences against reference SQL over a dense table and against hand-computed values."""

import pytest

from outskirts.llm import divergence, queries, queries_sql
from outskirts.llm.divergence import (
    SourceAudit,
    replicate_to_cube_cells,
    smoothed_probability,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_ROWS,
    generate_text,
    run_corpus_sql,
    write_corpus,
)
from tests.support import (
    assert_tables_equal,
    make_df,
    get_physical_plan,
    collect_multiset,
)

SOURCE_DOCUMENT_SCHEMA = "text string, lang string, source string"
# The last two sort differently in UTF-8 and in UTF-16.
SOURCES = [
    None,
    "",
    "a",
    "A",
    "b",
    "\N{FULLWIDTH LATIN SMALL LETTER Z}",
    "\N{SLIGHTLY SMILING FACE}",
]
EDGE_CASE_DOCUMENTS = [
    *(
        (doc_id, text, "en", SOURCES[i % 7])
        for i, (doc_id, text) in enumerate(EDGE_CASE_ROWS)
    ),
    *(
        (i, EDGE_CASE_TEXTS[i % 12], [None, ""][i % 2], SOURCES[i % 7])
        for i in range(130)
    ),
    *((i, generate_text(i, 80), "en", SOURCES[i % 5]) for i in range(200)),
    (1, None, "en", "without terms"),
    (2, "123", "en", "also without"),
    *((3, "too rare", "no vocabulary", source) for source in "xyz"),
    *[(4, "one source", "alone", "x")] * 10,
]


def assert_matches_sql(spark, data_dir):
    assert_tables_equal(
        queries.source_divergence(spark, data_dir),
        run_corpus_sql(data_dir, queries_sql.SOURCE_DIVERGENCE_SQL),
    )


def test_two_sources_match_hand_computed_values(spark):
    rows = [
        ("Tea, TEA 2tea tea-milk", "en", "a"),
        ("milk milk milk milk tea sugar", "en", "b"),
    ]
    audit = SourceAudit(make_df(spark, rows, SOURCE_DOCUMENT_SCHEMA), min_documents=2)
    p_high = 666_666_667
    p_low = 333_333_334
    p_pooled = 500_000_001
    pair_divergence = 2 * ((p_high - p_low) ** 2 // (p_high + p_low))
    term_score = (p_high - p_pooled) ** 2 // (p_high + p_pooled)
    assert collect_multiset(audit.divergences()) == {
        ("en", "a", "b", pair_divergence, 1): 1,
        ("en", "b", "a", pair_divergence, 1): 1,
    }
    assert collect_multiset(audit.telling_terms()) == {
        ("en", "a", "tea", term_score, 1): 1,
        ("en", "b", "milk", term_score, 1): 1,
    }


def test_term_contributions_sum_to_pairwise_divergence(spark):
    rows = [
        ("tea tea tea milk", "en", "a"),
        ("milk sugar salt", "en", None),
        ("thé", "fr", "a"),
        ("lait", "fr", "b"),
    ]
    audit = SourceAudit(make_df(spark, rows, SOURCE_DOCUMENT_SCHEMA), min_documents=1)
    terms = audit.terms_between("a", "").orderBy("rank").collect()
    assert [(row.lang, row.term) for row in terms] == [
        ("en", term) for term in ("tea", "salt", "sugar", "milk")
    ]
    assert (terms[0].p, terms[0].q) == (1 + 10**9 * 5 // 12, 1 + 10**9 * 2 // 11)
    assert (
        sum(row.value for row in terms)
        == audit.divergences().filter("lang = 'en'").first().value
    )
    assert audit.terms_between("a", "", top=1).collect() == terms[:1]
    assert audit.terms_between("a", "unknown").isEmpty()


def test_matches_sql_on_test_dataset(spark, larger_dir):
    assert_matches_sql(spark, larger_dir)


@pytest.mark.parametrize(
    "sources, terms", [(32, 8192), (2, 40)], ids=["one cell", "many cells"]
)
def test_edge_cases_match_sql_regardless_of_block_size(
    spark, tmp_path, monkeypatch, sources, terms
):
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", sources)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", terms)
    assert_matches_sql(spark, write_corpus(tmp_path, EDGE_CASE_DOCUMENTS))


def test_matches_sql_when_sources_exceed_broadcast_threshold(
    spark, tmp_path, tiny_slices
):
    assert_matches_sql(spark, write_corpus(tmp_path, EDGE_CASE_DOCUMENTS))


def test_matches_sql_on_empty_corpus(spark, tmp_path):
    assert_matches_sql(spark, write_corpus(tmp_path, []))


def test_cube_cell_size_is_bounded_with_many_sources_and_terms(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", 10)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 50)
    audit = SourceAudit(
        make_df(
            spark,
            [(generate_text(0, 600), "en", str(i)) for i in range(60)],
            SOURCE_DOCUMENT_SCHEMA,
        )
    )
    cell_sizes = (
        replicate_to_cube_cells(audit.shares, audit.groups)
        .groupBy("low_block", "high_block", "term_block")
        .count()
        .collect()
    )
    assert len(cell_sizes) > 100 and max(row["count"] for row in cell_sizes) < 3 * (
        2 * 10 * 50
    )
    pairs = audit.divergences()
    assert collect_multiset(pairs.select("value")) == {(0,): 60 * 59}
    assert "Cartesian" not in get_physical_plan(
        pairs
    ) and "NestedLoop" not in get_physical_plan(pairs)


def test_smoothed_probability_is_exact_when_product_exceeds_64_bits(spark):
    n = 10**13 + 7
    total = 3 * 10**14 + 1
    n_terms = 10**9
    counts = make_df(
        spark, [(n, total, n_terms)], "n bigint, total bigint, n_terms bigint"
    )
    assert counts.select(smoothed_probability("n", "total", 2)).first()[
        0
    ] == 1 + 10**9 * (n + 2) // (total + 2 * n_terms)
