"""Vocabulary statistics for a corpus. The empty string counts as a word, and lengths are in code points."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode_outer,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from outskirts.functions.aggregates import distinct_sketch, total
from outskirts.functions.text import split_tokens, token_count
from outskirts.operators.frames import sum_by_key
from outskirts.operators.words import explode_tokens

# Pre-aggregate sketches into this many groups so that no single task receives one from every partition.
SKETCH_GROUPS = 64


def _document_count_columns() -> list[Column]:
    return [lit(1).alias("n_documents"), token_count().alias("n_tokens")]


def summarize_vocabulary(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the vocabulary size and unweighted mean word length of a word count table."""
    return counts.groupBy(*by).agg(
        count("word").alias("n_words"), avg(length("word")).alias("avg_word_length")
    )


def length_distribution(counts: DataFrame) -> DataFrame:
    """Return the number of distinct words and tokens for each word length in a word count table."""
    return counts.groupBy(length("word").cast("long").alias("word_length")).agg(
        count("*").alias("n_words"), total("n").alias("n_tokens")
    )


def compare_vocabularies(documents: DataFrame, group_col: str) -> DataFrame:
    """Return document, token and word counts per group. ``n_own_words`` counts the words unique to a group."""
    words = explode_tokens(documents, [group_col]).distinct()
    groups_per_word = words.groupBy("word").agg(
        count("*").alias("n_groups"), F.max(group_col).alias(group_col)
    )
    totals = sum_by_key(
        documents.select(group_col, *_document_count_columns()),
        words.select(
            group_col, lit(1).alias("n_words"), length("word").alias("length")
        ),
        groups_per_word.filter(col("n_groups") == 1).select(
            group_col, lit(1).alias("n_own_words")
        ),
        by=[group_col],
    )
    return totals.withColumn("avg_word_length", try_divide("length", "n_words")).drop(
        "length"
    )


def vocabulary_growth(documents: DataFrame, date_col: str) -> DataFrame:
    """Return the number of new words and the cumulative vocabulary size for each date in ``date_col``."""
    first_seen = (
        explode_tokens(documents, [date_col])
        .groupBy("word")
        .agg(F.min(date_col).alias(date_col))
    )
    daily_counts = sum_by_key(
        documents.select(date_col, *_document_count_columns()),
        first_seen.select(date_col, lit(1).alias("new_words")),
        by=[date_col],
    )
    # The unpartitioned window only processes one row per calendar day.
    return daily_counts.withColumn(
        "total_words", F.sum("new_words").over(Window.orderBy(date_col))
    )


def estimate_vocabulary(documents: DataFrame, group_col: str) -> DataFrame:
    """Return token counts and approximate distinct word counts per group, plus a corpus-wide ``is_total`` row."""
    word = col("word")
    # Hash words first because the HLL sketch ignores empty strings.
    sketches = (
        documents.select(group_col, explode_outer(split_tokens()).alias("word"))
        .groupBy(group_col)
        .agg(
            count(word).alias("n_tokens"),
            distinct_sketch(when(word.isNotNull(), xxhash64(word))).alias("sketch"),
        )
    )
    overall = sketches.agg(
        total("n_tokens").alias("n_tokens"), hll_union_agg("sketch").alias("sketch")
    )
    return (
        sketches.withColumn("is_total", lit(False))
        .unionByName(
            overall.withColumn("is_total", lit(True)), allowMissingColumns=True
        )
        .select(
            "is_total",
            group_col,
            "n_tokens",
            hll_sketch_estimate("sketch").alias("n_words"),
        )
    )


def find_frequent_words(
    documents: DataFrame, share: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Return the words that make up at least ``share`` of all tokens, without shuffling the vocabulary.

    The frequent-items sketch never underestimates a count and overestimates it by at most ``error`` times the
    total token count, so words less than ``error`` below the threshold may appear as false positives.
    """
    if not 0 < error < share <= 1:
        raise ValueError(
            f"need 0 < error < share <= 1, got error {error!r} and share {share!r}"
        )
    max_items_tracked = math.ceil(4 / error)
    top_k = math.ceil(1 / (share - error))
    with_sketch_group = documents.withColumn(
        "sketch_group", spark_partition_id() % SKETCH_GROUPS
    )
    sketches = (
        explode_tokens(with_sketch_group, ["sketch_group"])
        .groupBy("sketch_group")
        .agg(
            count("*").alias("n_tokens"),
            expr(f"approx_top_k_accumulate(word, {max_items_tracked}) AS sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would fail to combine zero sketches.
    merged = sketches.groupBy(lit("corpus")).agg(
        total("n_tokens").alias("n_tokens"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    top_items = inline(expr(f"approx_top_k_estimate(sketch, {top_k})")).alias(
        "word", "n"
    )
    return merged.select(top_items, "n_tokens").filter(
        col("n") / col("n_tokens") >= share
    )
