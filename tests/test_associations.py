"""Test word burst and collocation detection on corpora small enough to verify by hand."""

from outskirts.operators.associations import (
    find_collocations,
    count_bigrams,
    find_word_bursts,
)
from tests.support import make_df, collect_multiset

DATED_TEXT_SCHEMA = "day bigint, text string"
WORD_PAIR_SCHEMA = "first_word string, second_word string, n bigint, n_documents bigint"


def test_burst_thresholds_are_inclusive(spark, tiny_slices):
    burst_rows = [(1, "hail hail rain new")] * 5 + [(1, None), (None, "hail")]
    baseline_rows = [(2, "hail rain"), (2, "rain"), (3, ""), (3, "sun"), (3, "sun")]
    bursts = find_word_bursts(
        make_df(spark, burst_rows + baseline_rows, DATED_TEXT_SCHEMA),
        "day",
        min_documents=5,
        min_ratio=5,
    )
    assert set(collect_multiset(bursts)) == {
        (1, "hail", 5, 1, 1.0),
        (1, "new", 5, 0, 0.0),
    }
    assert find_word_bursts(
        make_df(spark, burst_rows, DATED_TEXT_SCHEMA),
        "day",
        min_documents=5,
        min_ratio=5,
    ).isEmpty()


def test_bigrams_overlap_include_empty_tokens_and_never_span_documents(spark):
    documents = make_df(
        spark,
        [(1, text) for text in ("a a a", "a a", "b  ", "c", "", None)],
        DATED_TEXT_SCHEMA,
    )
    assert set(collect_multiset(count_bigrams(documents))) == {
        ("a", "a", 3, 2),
        ("b", "", 1, 1),
        ("", "", 1, 1),
    }


def test_lift_comparison_is_exact_beyond_64_bits(spark):
    large_count = 10**17
    equal_counts_df = make_df(
        spark,
        [("a", "b", large_count, 5), ("c", "d", large_count, 4)],
        WORD_PAIR_SCHEMA,
    )
    assert set(
        collect_multiset(
            find_collocations(equal_counts_df, min_documents=5, min_lift=2)
        )
    ) == {("a", "b", large_count, 5, 2.0)}
    unequal_counts_df = make_df(
        spark,
        [("a", "b", large_count + 1, 5), ("c", "d", large_count, 5)],
        WORD_PAIR_SCHEMA,
    )
    assert [
        row.first_word
        for row in find_collocations(
            unequal_counts_df, min_documents=5, min_lift=2
        ).collect()
    ] == ["c"]
