"""The document filter interface used by ``filter_audit``, and five common filters."""

import string
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, sha2, unhex

from outskirts.llm.tasks import apply_text_udf
from outskirts.operators.skew import salted_join

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SYMBOLS = b"#$%&*|"
_CAPITALS = string.ascii_uppercase.encode()
_TEXT_STATS_TYPE = pa.struct(
    dict.fromkeys(
        ("characters", "words", "distinct_words", "capitals", "symbols"), pa.int64()
    )
)


class Filter(NamedTuple):
    """A per-document expression computed in the single scan of the texts, and a function that selects failures from it.

    ``failing`` takes a DataFrame with a unique ``row``, ``doc_id`` and ``evidence``, and returns the rows that fail.
    """

    evidence: Column
    failing: Callable[[DataFrame], DataFrame]


def predicate_filter(condition: Column) -> Filter:
    """Build a row-level filter that fails documents where ``condition`` is true. A null condition passes."""
    return Filter(condition, lambda df: df.filter("evidence"))


def duplicate_filter(value: Column) -> Filter:
    """Build a filter that fails a document if any document with a smaller ``doc_id`` has the same string ``value``.

    Values are compared by SHA-256 across the whole corpus. Rows tied for the smallest id all pass, and rows with a null
    id or value are excluded from the comparison.
    """

    def find_duplicates(df: DataFrame) -> DataFrame:
        non_null_df = df.dropna(subset=["doc_id", "evidence"])
        # Including the id in the join key spreads duplicates of the same text across all tasks.
        originals_df = non_null_df.groupBy("evidence").agg(
            F.min("doc_id").alias("doc_id")
        )
        return salted_join(
            non_null_df, originals_df, ["evidence", "doc_id"], "left_anti", salt="row"
        )

    return Filter(unhex(sha2(value, 256)), find_duplicates)


def _compute_text_stats(text: bytes, characters: int) -> tuple[int, ...]:
    words = text.split()
    capitals, symbols = (
        len(text) - len(text.translate(None, charset))
        for charset in (_CAPITALS, SYMBOLS)
    )
    return characters, len(words), len(set(words)), capitals, symbols


def text_stats(column: str = "text") -> Column:
    """Return a struct of counts: ``characters``, ``words``, ``distinct_words``, ``capitals`` (A-Z) and ``symbols``.

    Words are split on ASCII whitespace and compared without normalization.
    """

    def compute_batch_stats(texts: pa.Array) -> pa.Array:
        stats = map(
            _compute_text_stats,
            texts.cast(pa.binary()).to_pylist(),
            pc.utf8_length(texts).to_pylist(),
        )
        return pa.array(list(stats), _TEXT_STATS_TYPE)

    return apply_text_udf(compute_batch_stats, _TEXT_STATS_TYPE, column)


def common_filters() -> dict[str, Filter]:
    """Return filters for short (A), repetitive (B), uppercase-heavy (C), markup-containing (D) and duplicate (E) texts.

    A null text is treated as empty: it is short, and a duplicate of any empty text with a smaller ``doc_id``.
    """
    stats = text_stats()
    return {
        "A": predicate_filter(stats["words"] < MIN_WORDS),
        "B": predicate_filter(
            100 * stats["distinct_words"] < MIN_DISTINCT_PERCENT * stats["words"]
        ),
        "C": predicate_filter(
            100 * stats["capitals"] > MAX_CAPITALS_PERCENT * stats["characters"]
        ),
        "D": predicate_filter(stats["symbols"] > 0),
        "E": duplicate_filter(coalesce("text", lit(""))),
    }
