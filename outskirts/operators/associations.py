"""Detect word bursts and collocations: words overrepresented in a period or next to another word."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, substring_index

from outskirts.functions.aggregates import total
from outskirts.functions.text import distinct_tokens, token_bigrams
from outskirts.operators.frames import count_rows
from outskirts.operators.skew import lookup_join
from outskirts.operators.words import term_counts
from outskirts.sources.scratch import materialize
from outskirts.validation import require_integer


def _decimal_product(left_col: str, right_col: str) -> Column:
    """Multiply two counts as decimals, since the product overflows 64 bits in a corpus of a few billion words."""
    return col(left_col).cast("decimal(19, 0)") * col(right_col).cast("decimal(19, 0)")


def find_word_bursts(
    documents: DataFrame, period_col: str, min_documents: int, min_ratio: int
) -> DataFrame:
    """Find words whose relative document frequency in a period is at least ``min_ratio`` times that outside it.

    Each row has the period, the ``word``, its document count in that period (``n_documents``, at least
    ``min_documents``), its count in other periods (``n_other``), and the count ``expected`` from the latter.
    Documents with a null text or period are ignored, and a single-period corpus has no bursts.
    """
    require_integer("min_documents", min_documents)
    require_integer("min_ratio", min_ratio, at_least=0)
    valid_docs = documents.filter(col("text").isNotNull() & col(period_col).isNotNull())
    totals = materialize(count_rows(valid_docs, "n_texts", [period_col]))
    totals = totals.withColumn(
        "other_texts", totals.agg(total("n_texts")).scalar() - col("n_texts")
    )
    tokens = valid_docs.select(period_col, explode(distinct_tokens()).alias("word"))
    counts = count_rows(tokens, "n_documents", [period_col, "word"])
    # This window is safe from skew: after aggregation, even the most frequent word has only one row per period.
    counts = counts.withColumn(
        "n_other",
        F.sum("n_documents").over(Window.partitionBy("word")) - col("n_documents"),
    )
    scaled_expected = _decimal_product("n_other", "n_texts")
    return (
        lookup_join(
            counts.filter(col("n_documents") >= min_documents),
            totals.filter("other_texts > 0"),
            [period_col],
        )
        .filter(
            _decimal_product("n_documents", "other_texts")
            >= scaled_expected * min_ratio
        )
        .select(
            *counts.columns,
            (scaled_expected.cast("double") / col("other_texts")).alias("expected")
        )
    )


def count_bigrams(documents: DataFrame) -> DataFrame:
    """Count the occurrences (``n``) and documents (``n_documents``) of each ``first_word``, ``second_word`` bigram."""
    counts = term_counts(documents, keep=(), terms=token_bigrams()).groupBy("word")
    return counts.agg(total("n").alias("n"), count("*").alias("n_documents")).select(
        substring_index("word", " ", 1).alias("first_word"),
        substring_index("word", " ", -1).alias("second_word"),
        "n",
        "n_documents",
    )


def find_collocations(
    bigrams: DataFrame, min_documents: int, min_lift: int
) -> DataFrame:
    """Filter ``count_bigrams`` output to rows with at least ``min_documents`` and a ``lift`` of at least ``min_lift``.

    Lift is a bigram's count divided by the count expected if first and second words were drawn independently
    from all bigrams.
    """
    require_integer("min_documents", min_documents)
    require_integer("min_lift", min_lift, at_least=0)
    bigrams = materialize(bigrams)
    frequent = bigrams.filter(col("n_documents") >= min_documents)
    for word_col, count_col in (("first_word", "n_first"), ("second_word", "n_second")):
        marginals = (
            bigrams.groupBy(word_col)
            .agg(total("n").alias(count_col))
            .filter(col(count_col) >= min_documents)
        )
        frequent = lookup_join(frequent, materialize(marginals), [word_col])
    scaled_observed = _decimal_product("n", "n_pairs")
    scaled_expected = _decimal_product("n_first", "n_second")
    return (
        frequent.withColumn("n_pairs", bigrams.agg(total("n")).scalar())
        .filter(scaled_observed >= scaled_expected * min_lift)
        .select(
            *bigrams.columns,
            (scaled_observed.cast("double") / scaled_expected.cast("double")).alias(
                "lift"
            )
        )
    )
