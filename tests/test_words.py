"""Tests for tokenization without normalization and for consistency across word count strategies."""

import pytest

from outskirts.operators import vocabulary, words
from outskirts.queries.words import word_count_by_bucket
from tests.support import collect_by_key, make_df, get_physical_plan, run_sql

TEXTS = ["a b a", "A  b", "", "c\td a.", "é\U0001f600 ", None]
EXPECTED_COUNTS = {"": 3, "A": 1, "a": 2, "a.": 1, "b": 2, "c\td": 1, "é\U0001f600": 1}


@pytest.fixture
def documents(spark):
    return make_df(spark, enumerate(TEXTS), "doc_id bigint, text string")


@pytest.mark.parametrize("strategy", words.STRATEGIES)
@pytest.mark.parametrize("buckets", [1, 5])
def test_all_strategies_return_same_counts(documents, strategy, buckets):
    assert (
        collect_by_key(words.word_counts(documents, strategy, buckets))
        == EXPECTED_COUNTS
    )


def test_mean_word_length_uses_distinct_words_and_code_points(documents):
    assert tuple(
        vocabulary.summarize_vocabulary(words.word_counts(documents)).first()
    ) == (7, 10 / 7)


@pytest.mark.parametrize("strategy, buckets", [("sorted", 8), ("map_salt", 0)])
def test_rejects_invalid_strategy_or_bucket_count(documents, strategy, buckets):
    with pytest.raises(ValueError):
        words.word_counts(documents, strategy, buckets)


def test_term_counts_avoid_shuffle_for_long_document(spark):
    long_text_expr = "array_join(transform(sequence(1, 300000), n -> string((n + id) % 100000)), ' ') AS text"
    counts_df = words.term_counts(
        spark.range(1).selectExpr("id AS doc_id", long_text_expr)
    )
    assert "Exchange" not in get_physical_plan(counts_df)
    assert collect_by_key(counts_df.groupBy("n").count()) == {3: 100_000}


def test_bucket_counts_sum_to_total_and_frequent_words_fill_all_buckets(
    spark, data_dir
):
    tokens_sql = "SELECT doc_id, unnest(string_split(text, ' ')) AS word FROM documents"
    counts_sql = f"SELECT word, count(*) AS n, count(DISTINCT doc_id) AS users FROM ({tokens_sql}) GROUP BY word"
    expected = run_sql(data_dir, counts_sql)
    actual = collect_by_key(word_count_by_bucket(spark, data_dir))
    assert len(actual) == expected.num_rows
    for row in expected.to_pylist():
        total, bucket_counts = actual[row["word"]]
        assert total == sum(bucket_counts) == row["n"] and len(bucket_counts) == 8
        assert (
            min(bucket_counts) >= (row["users"] >= 200)
            and sum(map(bool, bucket_counts)) <= row["users"]
        )
