"""Test detection of injected benchmark items, verbatim and paraphrased, against brute-force alignment."""

import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from outskirts.llm import decontamination, latent_space, queries
from outskirts.llm.cosine_index import CosineIndex, normalize_in_place
from outskirts.llm.decontamination import (
    SearchConfig,
    weighted_lcs,
    drop_contaminated,
    find_contamination,
)
from outskirts.llm.latent_space import (
    NO_WORD,
    HashedTexts,
    hash_to_bucket,
    fit_latent_space,
    count_passage_frequencies,
    randomized_svd,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    reference_word_hash,
    generate_text,
    read_parquet_rows,
)
from tests.llm.plain_contamination import reference_matches
from tests.support import collect_by_key, make_df, get_physical_plan, collect_multiset

BENCHMARK_ITEMS = [(i, generate_text(f"item {i}", 12 + 3 * i)) for i in range(40)]
BENCHMARK_SCHEMA = "item_id bigint, text string"


def inject_passage(seed, passage):
    return f"{generate_text(f'before {seed}', seed % 50)} {passage} {generate_text(f'after {seed}', seed % 37)}"


def perturb_text(seed, text, edit_rate):
    """Apply a random substitution, deletion or insertion to each word with probability ``edit_rate``."""
    rng = random.Random(seed)
    edits = (
        lambda word: generate_text(rng.random(), 1),
        lambda word: "",
        lambda word: f"{word} {generate_text(rng.random(), 1)}",
    )
    return " ".join(
        rng.choice(edits)(word) if rng.random() < edit_rate else word
        for word in text.split()
    )


def find_contaminating_items(spark, rows, benchmark, config=SearchConfig()):
    """Map each document id to the ids of the benchmark items that contaminate it."""
    item_ids_expr = (
        f"filter(matches, match -> match.evidence >= {config.min_evidence}).item_id"
    )
    return collect_by_key(
        find_contamination(
            make_documents_df(spark, rows), benchmark, config
        ).selectExpr("doc_id", item_ids_expr)
    )


def collect_overlaps(spark, rows, items, config=SearchConfig()):
    result_df = find_contamination(
        make_documents_df(spark, rows), make_df(spark, items, BENCHMARK_SCHEMA), config
    )
    return {
        (row.doc_id, row.item_id): row.overlap
        for row in result_df.selectExpr("doc_id", "inline(matches)").collect()
    }


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=7),
    st.lists(st.integers(0, 3), min_size=1, max_size=7),
)
def test_weighted_lcs_matches_recursive_reference(left, right):
    def reference_lcs(a, b):
        if not a or not b:
            return 0
        return (
            a[0] + 1 + reference_lcs(a[1:], b[1:])
            if a[0] == b[0]
            else max(reference_lcs(a[1:], b), reference_lcs(a, b[1:]))
        )

    section = np.array([left])
    assert weighted_lcs(section, section + 1.0, np.array([right])) == [
        reference_lcs(left, right)
    ]


def test_randomized_svd_recovers_low_rank_matrix():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 80)) + rng.normal(
        0, 0.01, (300, 80)
    )
    singular_values, components = randomized_svd(
        lambda basis: matrix.T @ (matrix @ basis), 80, rank=5
    )
    _, expected_values, expected_components = np.linalg.svd(matrix)
    np.testing.assert_allclose(singular_values, expected_values[:5], rtol=1e-6)
    np.testing.assert_allclose(
        np.abs(expected_components[:5] @ components), np.eye(5), atol=1e-4
    )


def test_passage_frequencies_cover_all_rows(spark):
    counts, n_passages = count_passage_frequencies(
        make_df(spark, [("a A, b",), ("",), ("a " * 33,)], "text string")
    )
    assert n_passages == 3 and sorted(counts[counts > 0]) == [1, 3]


def test_latent_space_is_fitted_on_all_passages_of_large_corpus(spark, monkeypatch):
    decompositions = []

    def svd_spy(*args):
        decompositions.append(randomized_svd(*args))
        return decompositions[-1]

    monkeypatch.setattr(latent_space, "randomized_svd", svd_spy)
    corpus = spark.range(40_000).selectExpr("concat('w', id) AS text")
    fit_latent_space(
        corpus,
        corpus.filter("length(text) = 2"),
        SearchConfig().rank,
        SearchConfig().sample_passages,
    )
    # Each of the ten words is a target with weight 1 and makes up exactly one passage of the corpus.
    ((singular_values, _),) = decompositions
    np.testing.assert_allclose(
        singular_values**2 - 1, np.full(10, 10 / 40_000), rtol=0.02
    )


def test_cooccurrence_table_and_block_multiplication_give_same_latent_space(
    spark, monkeypatch
):
    corpus = make_df(
        spark,
        [("",), ("a a b a",), *((generate_text(i, 70),) for i in range(50))],
        "text string",
    )
    targets = make_df(spark, [("a b b",), (generate_text(3, 40),)], "text string")
    pair_loadings = fit_latent_space(corpus, targets, rank=64).loadings
    monkeypatch.setattr(latent_space, "PAIR_TABLE_WORDS", 0)
    block_loadings = fit_latent_space(corpus, targets, rank=64).loadings
    np.testing.assert_allclose(
        pair_loadings @ pair_loadings.T, block_loadings @ block_loadings.T, atol=1e-3
    )


@pytest.mark.parametrize(
    "block_bytes", [10**6, 10_000], ids=["one block", "two blocks"]
)
def test_detects_copies_and_paraphrases_without_false_positives(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rows = [
        (i, inject_passage(i, text.upper().replace(",", ";")))
        for i, text in BENCHMARK_ITEMS
    ]
    rows += [
        (100 + i, inject_passage(100 + i, perturb_text(i, text, 0.15)))
        for i, text in BENCHMARK_ITEMS
    ]
    rows += [(200 + i, generate_text(i, 300)) for i in range(200)]
    actual = find_contaminating_items(
        spark, rows, make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    )
    assert actual == {i: [i % 100] if i < 200 else [] for i, _ in rows}


def test_retrieval_has_high_recall_against_brute_force(spark):
    rows = [
        (
            seed,
            inject_passage(
                seed, perturb_text(seed, BENCHMARK_ITEMS[seed % 40][1], 0.5)
            ),
        )
        for seed in range(200)
    ]
    retrieved = collect_overlaps(spark, rows, BENCHMARK_ITEMS, SearchConfig(rank=64))
    expected = reference_matches(rows, BENCHMARK_ITEMS)
    assert len(expected) > 150 and len(retrieved) >= 0.9 * len(expected)
    # Words that hash to the same bucket share an IDF, hence the tolerance.
    assert retrieved == pytest.approx(
        {pair: expected[pair] for pair in retrieved}, abs=0.03
    )


def test_overlaps_match_brute_force_with_bucketed_idf(spark):
    items = [(i, generate_text(f"item {i}", 14 + i % 19)) for i in range(100)]
    rows = [
        (seed, inject_passage(seed, perturb_text(seed, items[seed % 100][1], 0.6)))
        for seed in range(300)
    ]
    retrieved = collect_overlaps(spark, rows, items, SearchConfig(min_cosine=-2))
    expected = reference_matches(
        rows,
        items,
        counted_as=lambda word: hash_to_bucket(reference_word_hash(word) >> 1),
    )
    assert 100 < len(expected) < 280 and retrieved == pytest.approx(expected, abs=1e-5)


def test_excerpts_do_not_copy_full_text():
    texts = HashedTexts(np.arange(10**6), np.array([0, 10**6]))
    tracemalloc.start()
    excerpts = texts.excerpts(
        np.array([-1, 10**6 - 2]), 3, np.zeros(2, int), np.full(2, 10**6)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        excerpts.tolist() == [[NO_WORD, 0, 1], [10**6 - 2, 10**6 - 1, NO_WORD]]
        and peak_bytes < 10**6
    )


@example([])
@example([0, 0])
@given(st.lists(st.integers(0, 100), max_size=5))
def test_passage_context_does_not_cross_text_boundaries(lengths):
    texts = HashedTexts(np.arange(sum(lengths)), np.cumsum([0, *lengths]))
    padded = [
        ([NO_WORD] * 16 + texts.row(i).tolist() + [NO_WORD] * 48, n)
        for i, n in enumerate(lengths)
        if n
    ]
    expected = [
        words[start : start + 64]
        for words, n in padded
        for start in range(0, max(1, n - 16), 16)
    ]
    passages = decontamination._Passages(texts)
    assert passages.around(np.arange(len(passages.rows))).tolist() == expected


def test_item_split_across_consecutive_documents_does_not_match(spark):
    words = generate_text("divided", 30).split()
    fragments = [
        f"{generate_text(0, 22)} {' '.join(words[:10])}",
        " ".join(words[10:22]),
        "",
        " ".join(words[22:]),
    ]
    documents = make_documents_df(
        spark, enumerate([*fragments, " ".join(words), generate_text(1, 5000)])
    )
    result_df = find_contamination(
        documents,
        make_df(spark, [(7, " ".join(words))], BENCHMARK_SCHEMA),
        SearchConfig(min_cosine=-2),
    )
    (match,) = result_df.selectExpr("doc_id", "inline(matches)").collect()
    assert (match.doc_id, match.overlap, match.cosine) == (
        4,
        1.0,
        pytest.approx(1, abs=1e-5),
    )


def test_no_matches_without_cosine_candidates(spark):
    rows = [(i, inject_passage(i, text)) for i, text in BENCHMARK_ITEMS]
    assert (
        collect_overlaps(spark, rows, BENCHMARK_ITEMS, SearchConfig(min_cosine=99))
        == {}
    )


@pytest.mark.parametrize("n_items", [200, 5000, 20_000])
def test_recall_stays_high_as_benchmark_grows(spark, n_items):
    items = [(i, generate_text(f"item {i}", 14 + i % 46)) for i in range(n_items)]
    rows = [
        (i, inject_passage(i, perturb_text(i, text, 0.3))) for i, text in items[:200]
    ]
    # As in a large corpus, the contaminated documents are not in the sample used to fit the latent space.
    retrieved = collect_overlaps(spark, rows, items, SearchConfig(sample_passages=0))
    expected = reference_matches(rows, items)
    assert len(expected) > 190 and len(retrieved.keys() & expected.keys()) >= 0.9 * len(
        expected
    )
    assert all(doc_id == item_id for doc_id, item_id in retrieved)


def test_full_recall_with_thousands_of_items(spark):
    rng = random.Random(0)

    def generate_words(count):
        return " ".join(f"w{rng.randrange(500)}" for _ in range(count))

    def replace_every_third_word(text):
        return " ".join(
            generate_words(1) if position % 3 == 1 else word
            for position, word in enumerate(text.split())
        )

    items = [(i, generate_words(15 + i % 3)) for i in range(2000)]
    rows = [
        (
            i,
            f"{generate_words(16 + i % 16)} {replace_every_third_word(text)} {generate_words(32)}",
        )
        for i, text in items[:80]
    ]
    retrieved = collect_overlaps(spark, rows, items, SearchConfig(sample_passages=0))
    assert (
        retrieved.keys()
        == reference_matches(rows, items).keys()
        == {(i, i) for i, _ in rows}
    )


def test_search_scans_smaller_fraction_of_larger_index_with_high_recall():
    rng = np.random.default_rng(0)
    scanned_fractions = []
    for size in (5000, 30_000):
        vectors = normalize_in_place(rng.normal(size=(size, 128)).astype(np.float32))
        query_vectors = normalize_in_place(0.8 * vectors[:500] + 0.6 * vectors[-500:])
        index = CosineIndex(vectors)
        assert sorted(np.concatenate(index.lists)) == list(range(size))
        scanned_fractions.append(
            index.probed(query_vectors, 48).mean(axis=1)
            @ list(map(len, index.lists))
            / size
        )
        assert (
            sum(
                (query_ids == vector_ids).sum()
                for query_ids, vector_ids in index.search(
                    query_vectors, np.full(size, 0.7), 48
                )
            )
            >= 475
        )
    assert scanned_fractions[0] < 0.35 and scanned_fractions[1] < 0.06


@pytest.mark.parametrize("size", [0, 1, 700])
def test_probing_all_lists_matches_exact_cosine_search(size):
    rng = np.random.default_rng(size)
    vectors, query_vectors = (
        normalize_in_place(rng.normal(size=(count, 16))) for count in (size, 2500)
    )
    query_vectors[7], thresholds = 0, rng.uniform(-0.2, 0.7, size)
    hits = [
        pair
        for batch in CosineIndex(vectors).search(query_vectors, thresholds, 48)
        for pair in zip(*batch)
    ]
    expected_mask = (query_vectors @ vectors.T >= thresholds) & query_vectors.any(
        axis=1, keepdims=True
    )
    assert np.array_equal(np.reshape(sorted(hits), (-1, 2)), np.argwhere(expected_mask))


@pytest.mark.parametrize(
    "block_bytes", [10**6, 8000], ids=["one block", "several blocks"]
)
def test_shared_instruction_alone_does_not_match(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    instruction = generate_text("instruction", 32)
    questions = [
        generate_text(f"question {i}", (2, 12, 32)[i % 3]) + f" q{i}" for i in range(50)
    ]
    items = [(i, f"{instruction} {question}") for i, question in enumerate(questions)]
    injected_texts = [
        instruction,
        items[3][1],
        questions[3],
        items[4][1],
        questions[4],
        perturb_text(0, questions[5], 0.2),
    ]
    rows = [
        *((i, inject_passage(i, text)) for i, text in enumerate(injected_texts)),
        (9, generate_text(0, 20_000)),
    ]
    overlaps = collect_overlaps(spark, rows, items)
    assert overlaps.keys() == {(1, 3), (3, 4), (4, 4), (5, 5)}
    assert overlaps == pytest.approx(reference_matches(rows, items), abs=0.02)


def test_evidence_is_summed_across_item_sections(spark):
    words = generate_text("long item", 320).split()
    separated_sections = [*words[:32], generate_text(1, 500), *words[160:192]]
    rows = [
        (i, inject_passage(i, " ".join(part)))
        for i, part in enumerate(
            [words, words[:32], words[100:190], separated_sections]
        )
    ]
    overlaps = collect_overlaps(
        spark, [*rows, (9, generate_text(0, 20_000))], [(7, " ".join(words))]
    )
    assert overlaps == pytest.approx(
        {(0, 7): 1, (2, 7): 90 / 320, (3, 7): 64 / 320}, abs=0.04
    )


def test_short_item_matches_are_reported_with_stable_evidence_as_corpus_grows(spark):
    benchmark = make_df(
        spark, [(1, "of the"), (2, "that is in a of the")], BENCHMARK_SCHEMA
    )

    def collect_evidence(n_words):
        documents = make_documents_df(
            spark, [(0, "That is in a of the."), (1, generate_text(0, n_words))]
        )
        matches = (
            find_contamination(documents, benchmark)
            .filter("doc_id = 0")
            .first()
            .matches
        )
        return {match.item_id: match.evidence for match in matches}

    small = collect_evidence(2000)
    large = collect_evidence(200_000)
    assert (
        small == pytest.approx(large, abs=0.5)
        and large[1] < SearchConfig().min_evidence < large[2]
    )


def test_existing_matches_column_is_overwritten_unless_output_is_renamed(spark):
    documents = make_documents_df(spark, [(0, BENCHMARK_ITEMS[9][1])])
    benchmark = make_df(spark, BENCHMARK_ITEMS[9:10], BENCHMARK_SCHEMA)
    result_df = find_contamination(documents, benchmark)
    assert (
        result_df.columns == documents.columns
        and result_df.first().matches[0].item_id == 9
    )
    assert (
        find_contamination(documents, benchmark, matches="items").first().matches
        == "own"
    )


def test_loose_paraphrase_matches_only_with_answer(spark):
    question = "alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo lima mike november oscar papa"
    paraphrase = "alpha x charlie x echo x golf x india x kilo x mike x oscar x"
    benchmark = make_df(
        spark, [(1, question, "Forty-two")], f"{BENCHMARK_SCHEMA}, answer string"
    )
    reversed_question = " ".join(reversed(question.split()))
    rows = [
        (0, paraphrase),
        (1, f"{paraphrase}? It is forty two."),
        (2, f"{reversed_question} forty two"),
        (3, generate_text(0, 5000)),
    ]
    assert find_contaminating_items(spark, rows, benchmark) == {
        0: [],
        1: [1],
        2: [],
        3: [],
    }


def test_short_item_matches_with_rare_words_or_answer(spark):
    # The questions and answers are synthetic.
    items = [
        (1, "Which river flows through the old capital?", "Velmar"),
        (2, "Is that a", "zorb"),
        (3, "of the", None),
    ]
    items += [(4, "Name three quillfish", None), (5, "a", "the"), (6, "", "zorb")]
    cases = {
        0: ("WHICH river flows through the old capital - Velmar.", [1]),
        1: ("which river flows through the old capital", [1]),
        2: ("Is that a ...? Yes, zorb.", [2]),
        3: ("Zorb! Is that a", [2]),
        4: ("name three quillfish", [4]),
        5: ("is that a of the", []),
        6: (f"is that a {generate_text(0, 100)} zorb", []),
        7: ("capital old the through flows river which Velmar", []),
    }
    rows = [(i, inject_passage(i, text)) for i, (text, _) in cases.items()]
    clean_rows = [
        (10, "name three"),
        (11, "quillfish"),
        (12, None),
        (13, generate_text(1, 20_000)),
    ]
    actual = find_contaminating_items(
        spark,
        rows + clean_rows,
        make_df(spark, items, f"{BENCHMARK_SCHEMA}, answer string"),
    )
    assert actual == {i: expected_ids for i, (_, expected_ids) in cases.items()} | {
        i: [] for i, _ in clean_rows
    }


def test_handles_edge_case_rows(spark):
    items = [
        *BENCHMARK_ITEMS[:3],
        BENCHMARK_ITEMS[0],
        (None, BENCHMARK_ITEMS[5][1]),
        (50, None),
        (51, ""),
        (52, "a"),
    ]
    benchmark = make_df(spark, items, BENCHMARK_SCHEMA)
    contaminated_rows = [
        (30, f"{LONG_TEXT} {BENCHMARK_ITEMS[0][1]}"),
        (31, BENCHMARK_ITEMS[5][1]),
    ]
    assert find_contaminating_items(spark, contaminated_rows, benchmark) == {
        30: [0],
        31: [None],
    }
    clean_df = drop_contaminated(
        make_documents_df(spark, EDGE_CASE_ROWS + contaminated_rows), benchmark
    )
    assert collect_multiset(clean_df) == collect_multiset(
        make_documents_df(spark, EDGE_CASE_ROWS)
    ) and "Exchange" not in get_physical_plan(clean_df)
    assert find_contaminating_items(spark, [], benchmark) == {}
    assert find_contaminating_items(
        spark, contaminated_rows[1:], benchmark.limit(0)
    ) == {31: []}


def test_flags_verbatim_items_in_test_dataset(spark, larger_dir):
    items = read_parquet_rows(larger_dir, "benchmark", "item_id", "text")
    documents = read_parquet_rows(larger_dir, "documents", "doc_id", "text")
    expected = {
        doc_id: ",".join(str(i) for i, item in items if item in text)
        for doc_id, text in documents
    }
    result = collect_by_key(queries.contamination(spark, larger_dir))
    assert any(expected.values())
    assert all(
        result[doc_id][:3] == (True, item_ids, 1.0)
        for doc_id, item_ids in expected.items()
        if item_ids
    )
    assert sum(
        result[doc_id][0] for doc_id, item_ids in expected.items() if not item_ids
    ) <= 0.003 * len(documents)
