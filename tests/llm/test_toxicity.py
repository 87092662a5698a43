"""Test the toxicity classifier on held-out texts. The insults are made up for the tests."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from outskirts.llm import queries, toxicity
from tests.brute_force import roc_auc
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import collect_by_key, make_df

LABEL_SCHEMA = "doc_id bigint, toxic bigint"
INSULTS = ["grombler", "snarfwit", "blaggart"]


def example(seed):
    insult = f" you {INSULTS[seed % 3]} " if seed % 5 == 0 else " "
    return seed, generate_text(seed, 5 + seed % 60) + insult + generate_text(
        -seed - 0.5, seed % 20
    )


def predict_scores(spark, model, rows):
    documents = make_documents_df(spark, rows)
    return np.array(
        [row[0] for row in documents.select(model.score(documents)).collect()]
    )


def test_features_are_distinct_ngrams_per_text():
    texts = ["abababab ABAB", *EDGE_CASE_TEXTS[1:5], "naïve 日本語"]
    rows, buckets = toxicity.hash_ngram_buckets(pa.array(texts))
    for row, text in enumerate(texts):
        padded = f" {text.lower()} ".replace("\n", " ")
        ngrams = {
            padded[start : start + n]
            for n in toxicity.NGRAM_LENGTHS
            for start in range(len(padded) - n + 1)
        }
        assert (
            buckets[rows == row].tolist()
            == toxicity.hash_ngram_buckets(pa.array([text]))[1].tolist()
        )
        assert (rows == row).sum() == len(ngrams)


def test_log_count_ratios_use_smoothed_rates(spark):
    examples = make_df(
        spark,
        [("a", 1.0), ("a", 0.0), ("b", 0.0), ("b", 0.0)],
        "text string, label double",
    )
    ratios = toxicity.log_count_ratios(examples, n_toxic=1, n_clean=3, max_features=9)[
        "ratio"
    ].to_pylist()
    assert sorted(ratios) == pytest.approx(
        [math.log(0.25 / (2 / 3 + 0.25)), math.log(1.25 / (1 / 3 + 0.25))]
    )


def test_feature_selection_breaks_ties_by_lowest_bucket(spark):
    examples = make_df(
        spark, [("abcd", 1.0), ("wxyz", 0.0)], "text string, label double"
    )
    selected_buckets = toxicity.log_count_ratios(
        examples, n_toxic=1, n_clean=1, max_features=5
    )["bucket"].to_pylist()
    assert (
        selected_buckets
        == sorted(toxicity.hash_ngram_buckets(pa.array(["abcd", "wxyz"]))[1])[:5]
    )


def reference_scores(train_texts, labels, test_texts, penalty):
    """Score texts with logistic regression, fitted by Newton's method on unhashed n-grams scaled by log-count ratios."""

    def extract_ngrams(text):
        return {
            f" {text} "[start : start + n]
            for n in range(3, 8)
            for start in range(len(text) + 3 - n)
        }

    vocabulary = sorted(set().union(*map(extract_ngrams, train_texts)))
    x_train, x_test = (
        np.array([np.isin(vocabulary, list(extract_ngrams(text))) for text in texts])
        for texts in (train_texts, test_texts)
    )
    toxic_rates, clean_rates = (
        x_train[labels == label].mean(axis=0) + 1 / len(labels) for label in (1, 0)
    )
    x_train, x_test = (
        np.column_stack([x * np.log(toxic_rates / clean_rates), np.ones(len(x))])
        for x in (x_train, x_test)
    )
    weights = np.zeros(x_train.shape[1])
    penalties = np.diag([penalty] * len(vocabulary) + [0])
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-x_train @ weights))
        hessian = (
            x_train.T * (probabilities * (1 - probabilities)) @ x_train + penalties
        )
        weights -= np.linalg.solve(
            hessian, x_train.T @ (probabilities - labels) + penalties @ weights
        )
    return 1 / (1 + np.exp(-x_test @ weights))


def test_scores_match_reference_model(spark):
    rng = np.random.default_rng(0)
    texts = list(
        dict.fromkeys(
            " ".join(rng.choice(["ab", "cde", "f", "snarf", "go"], 4))
            for _ in range(150)
        )
    )
    train_texts, test_texts = texts[:100], texts[100:]
    labels = np.array(
        [int(("snarf" in text) != (rng.random() < 0.1)) for text in train_texts]
    )
    labels_df = make_df(spark, enumerate(labels.tolist()), LABEL_SCHEMA)
    model = toxicity.fit_toxicity(
        make_documents_df(spark, enumerate(train_texts)),
        labels_df,
        penalty=30,
        sparsity=0,
    )
    expected = reference_scores(train_texts, labels, test_texts, penalty=30)
    # Allow some tolerance because the optimizer stops just short of full convergence.
    assert (
        predict_scores(spark, model, enumerate(test_texts))
        == pytest.approx(expected, abs=0.02)
        and np.ptp(expected) > 0.5
    )


def test_scores_unseen_texts_and_edge_case_rows(spark):
    train_rows = [example(seed) for seed in range(100, 700)]
    labels = [(seed, int(seed % 5 == 0)) for seed, _ in train_rows]
    labels += [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (4, 0),
        (4, 1),
        (20, 0),
        (21, 0),
        (9999, 1),
    ]
    model = toxicity.fit_toxicity(
        make_documents_df(spark, train_rows + EDGE_CASE_ROWS),
        make_df(spark, labels, LABEL_SCHEMA),
    )
    test_seeds = range(1000, 1200)
    assert (
        (predict_scores(spark, model, map(example, test_seeds)) >= 0.3)
        == [seed % 5 == 0 for seed in test_seeds]
    ).all()
    assert (
        predict_scores(
            spark,
            model,
            [(1, "YOU SNARFWITS!"), (2, "the " * 400_000 + "you grombler")],
        )
        > 0.3
    ).all()
    edge_case_scores = predict_scores(spark, model, EDGE_CASE_ROWS)
    assert (
        len(edge_case_scores) == len(EDGE_CASE_ROWS)
        and ((0 <= edge_case_scores) & (edge_case_scores <= 1)).all()
    )
    assert (
        edge_case_scores[0]
        == edge_case_scores[1]
        == pytest.approx(1 / (1 + math.exp(-model.intercept)))
    )
    assert len(predict_scores(spark, model, [])) == 0


def test_sparse_model_outperforms_dense_on_few_long_examples(spark):
    def make_long_example(seed):
        return seed, generate_text(seed, 400) + (
            f" {INSULTS[seed % 3]}" if seed % 5 == 0 else ""
        )

    train_df = make_documents_df(spark, list(map(make_long_example, range(60))))
    test_seeds = range(1000, 1300)
    labels = make_df(
        spark, [(seed, int(seed % 5 == 0)) for seed in range(60)], LABEL_SCHEMA
    )
    dense = toxicity.fit_toxicity(train_df, labels, sparsity=0)
    sparse = toxicity.fit_toxicity(train_df, labels)
    is_toxic = np.array(test_seeds) % 5 == 0
    dense_mse, sparse_mse = (
        np.mean(
            (
                predict_scores(spark, model, map(make_long_example, test_seeds))
                - is_toxic
            )
            ** 2
        )
        for model in (dense, sparse)
    )
    assert sparse_mse < dense_mse and 0 < len(sparse.buckets) < len(dense.buckets) / 4


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 1), (3, 1)], 0.75)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, score):
    rows = [(1, "some text"), (2, "some text"), (3, None)]
    model = toxicity.fit_toxicity(
        make_documents_df(spark, rows), make_df(spark, labels, LABEL_SCHEMA)
    )
    assert predict_scores(spark, model, rows) == pytest.approx([score] * 3)


def test_toxicity_query_ranks_held_out_documents_without_label_leakage(
    spark, larger_dir, tmp_path
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    labels = read_parquet_rows(larger_dir, "labels", "doc_id", "toxic")
    flipped_labels = [(doc_id, toxic ^ is_held_out(doc_id)) for doc_id, toxic in labels]
    make_df(spark, flipped_labels, LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{larger_dir}/documents.parquet")
    result = collect_by_key(queries.toxicity_scores(spark, str(tmp_path)))
    assert all(
        row == (is_held_out(doc_id), row[1], row[1] >= 0.3)
        for doc_id, row in result.items()
    )
    score, toxic = np.array(
        [(result[doc_id][1], toxic) for doc_id, toxic in labels if is_held_out(doc_id)]
    ).T
    assert roc_auc(score, toxic == 1) > 0.85 and np.mean((score >= 0.3) == toxic) > 0.92
