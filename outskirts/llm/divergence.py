"""Measure the divergence between the term distributions of a corpus's sources, within each language.

Each source has a smoothed distribution over the language's vocabulary, in integer parts per billion. Two are compared
by their triangular discrimination, the sum of (p - q)² / (p + q) over all terms (Topsøe, 2000). All arithmetic is
on integers, so the result does not depend on partitioning.

Comparing all sources over all terms has the structure of a matrix product, and is partitioned like one (Agarwal et al.,
"A Three-Dimensional Approach to Parallel Matrix Multiplication", 1995). The sources × sources × terms cube is split
into cells of bounded size. Each task receives replicas of the two slices that span its cell, and the partial
divergences are summed along the term axis.
"""

import string
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from outskirts.llm.groups import repartition_by_keys
from outskirts.llm.tasks import offsets_to_segment_ids, iter_text_batches, clean_text
from outskirts.llm.words import (
    group_batches,
    build_byte_lookup,
    look_up,
    split_by_byte_mask,
)
from outskirts.operators.frames import sum_by_key, top_n_per_group, union_by_name
from outskirts.operators.skew import lookup_join
from outskirts.sources.scratch import materialize
from outskirts.validation import require_integer

SCALE = 1_000_000_000
BLOCK_SOURCES = 32
BLOCK_TERMS = 8192
_IS_TERM_BYTE = build_byte_lookup(string.ascii_letters) | (np.arange(256) >= 0x80)
_GROUP_KEYS = ["lang", "source"]
_CELL_KEYS = ["lang", "low_block", "high_block", "term_block"]
_TERM_DIVERGENCE_EXPR = "(p - q) * (p - q) div (p + q) AS value"


def _count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per distinct term of each text, with its count in that text."""
    terms = split_by_byte_mask(
        pc.ascii_lower(batch["text"]), partial(look_up, _IS_TERM_BYTE)
    )
    pairs, counts = np.unique(
        offsets_to_segment_ids(terms.bounds) << 32 | terms.codes, return_counts=True
    )
    groups = batch.select(_GROUP_KEYS).take(pairs >> 32)
    return groups.append_column(
        "term", terms.distinct.take(pairs & 0xFFFFFFFF)
    ).append_column("n", pa.array(counts))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in group_batches(map(_count_batch, iter_text_batches(batches))):
        grouped = pa.Table.from_batches(batch_group).group_by(
            [*_GROUP_KEYS, "term"], use_threads=False
        )
        totals = grouped.aggregate([("n", "sum"), ("n", "count")])
        yield from totals.rename_columns(
            {"n_sum": "n", "n_count": "n_documents"}
        ).to_batches(1 << 16)


def count_vocabulary_terms(documents: DataFrame, min_documents: int) -> DataFrame:
    """Count terms per source, keeping those that occur in at least ``min_documents`` texts of the language.

    Each row has the term's count ``n`` in the source and ``lang_n`` in the language. One row per term is flagged
    ``is_first``. Counts are pre-aggregated map-side, so neither a large source nor a frequent term creates a hot key.
    """
    counts = documents.mapInArrow(
        _count_terms,
        "lang string, source string, term string, n long, n_documents long",
    )
    totals = sum_by_key(counts.repartition("lang", "term"), by=[*_GROUP_KEYS, "term"])
    term_window = Window.partitionBy("lang", "term")
    lang_stats = {
        "lang_n": F.sum("n").over(term_window),
        "n_documents": F.sum("n_documents").over(term_window),
        "is_first": col("source") == F.min("source").over(term_window),
    }
    return (
        totals.withColumns(lang_stats)
        .filter(col("n_documents") >= min_documents)
        .drop("n_documents")
    )


def _group_totals(documents: DataFrame, counts: DataFrame) -> DataFrame:
    """Return every source with its ``total``, and its language's ``lang_total``, ``n_terms`` and ``n_sources``."""
    sums = counts.select(
        *_GROUP_KEYS,
        col("n").alias("total"),
        col("is_first").cast("long").alias("n_terms"),
    )
    lang_window = Window.partitionBy("lang")
    return sum_by_key(
        sums, documents.select(_GROUP_KEYS).distinct(), by=_GROUP_KEYS
    ).withColumns(
        {
            "lang_total": F.sum("total").over(lang_window),
            "n_terms": F.sum("n_terms").over(lang_window),
            "n_sources": count("*").over(lang_window),
        }
    )


def smoothed_probability(count_expr: str, total_expr: str, smoothing: int) -> Column:
    """Return a term's smoothed probability in parts per ``SCALE``, plus one. Decimals avoid overflow for any count."""
    numerator = f"CAST({count_expr} + {smoothing} AS DECIMAL(20)) * {SCALE}"
    return expr(
        f"1 + {numerator} div greatest({total_expr} + {smoothing} * n_terms, 1)"
    )


def replicate_to_cube_cells(probs: DataFrame, groups: DataFrame) -> DataFrame:
    """Replicate each slice of the probability table to the cells it spans, generating only the upper triangle.

    Every slice also has a null-term row for each of its sources, whose ``p`` is the probability of an unseen term.
    """
    source_blocks = ceil(col("n_sources") / BLOCK_SOURCES)
    term_blocks = greatest(ceil(col("n_terms") / BLOCK_TERMS), lit(1))
    slices = union_by_name(
        probs.withColumn("term_block", pmod(xxhash64("term"), term_blocks)),
        groups.withColumn("term_block", explode(sequence(lit(0), term_blocks - 1))),
    )
    block = pmod(xxhash64("source"), source_blocks)
    other = col("other_block")
    replicas = slices.withColumn(
        "other_block", explode(sequence(lit(0), source_blocks - 1))
    )
    cell_cols = {
        "low_block": least(block, other),
        "high_block": greatest(block, other),
        "is_low": block <= other,
    }
    return replicas.withColumns(cell_cols).select(
        *_CELL_KEYS, "is_low", "source", "term", "p", "n_terms"
    )


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compute_cell_divergences(key: tuple[pa.Scalar, ...], cell: pa.Table) -> pa.Table:
    """Compute the partial divergence of each pair of sources in a cell.

    The first cell along the term axis adds a baseline that treats the whole vocabulary as unseen in both sources, and
    every cell corrects it for the terms it receives. Terms that no source of a cell uses are thus never sent there.
    """
    lang, low_block, high_block, term_block = (part.as_py() for part in key)
    groups = cell.filter(cell["term"].is_null())
    entries = cell.filter(cell["term"].is_valid())
    sources = groups["source"].combine_chunks()
    unseen_p = groups["p"].to_numpy()
    is_low = groups["is_low"].to_numpy()
    terms = entries["term"].combine_chunks().dictionary_encode()
    probs = np.repeat(unseen_p[:, None], len(terms.dictionary), axis=1)
    probs[
        pc.index_in(entries["source"], sources).to_numpy(), terms.indices.to_numpy()
    ] = entries["p"].to_numpy()

    pair_mask = (
        np.triu(np.outer(is_low, is_low), 1)
        if low_block == high_block
        else np.outer(is_low, ~is_low)
    )
    seen_sums = [
        _triangular_discrimination(p, probs[row_mask]).sum(axis=1)
        for p, row_mask in zip(probs, pair_mask)
    ]
    left, right = np.nonzero(pair_mask)
    n_unseen = (groups["n_terms"][0].as_py() if term_block == 0 else 0) - probs.shape[1]
    values = np.concatenate(seen_sums) + n_unseen * _triangular_discrimination(
        unseen_p[left], unseen_p[right]
    )
    langs = pa.array([lang] * len(values), pa.string())
    return pa.table(
        {
            "lang": langs,
            "source": sources.take(left),
            "other": sources.take(right),
            "value": values,
        }
    )


def _select_top_terms(terms: DataFrame, top: int, by: Sequence[str]) -> DataFrame:
    ranked = top_n_per_group(terms, top, [desc("value"), "term"], by, "rank")
    return ranked.withColumn("rank", col("rank").cast("int"))


class SourceAudit:
    """Term distributions of each ``source`` within each ``lang``, from counts that are materialized once.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary is the terms
    in at least ``min_documents`` of its rows, and ``smoothing`` is added to each count. A null text, language or source
    is treated as the empty string, duplicate rows are all counted, and a source without terms is uniformly distributed.
    """

    def __init__(
        self, documents: DataFrame, min_documents: int = 10, smoothing: int = 2
    ):
        require_integer("min_documents", min_documents, at_least=1)
        require_integer("smoothing", smoothing, at_least=1)
        documents = documents.select(
            *(clean_text(name).alias(name) for name in (*_GROUP_KEYS, "text"))
        )
        counts = materialize(count_vocabulary_terms(documents, min_documents))
        groups = materialize(_group_totals(documents, counts))
        prob_cols = {
            "p": smoothed_probability("n", "total", smoothing),
            "q": smoothed_probability("lang_n", "lang_total", smoothing),
        }
        self.shares = lookup_join(counts, groups, _GROUP_KEYS).withColumns(prob_cols)
        self.groups = groups.withColumn(
            "p", smoothed_probability("0", "total", smoothing)
        )

    def divergences(self) -> DataFrame:
        """Return the divergence ``value`` and ``rank`` for each source and every ``other`` source of its language.

        Rank 1 is the most divergent, with ties broken by name. In a language with an empty vocabulary all values are 0.
        """
        cells = repartition_by_keys(
            replicate_to_cube_cells(self.shares, self.groups), _CELL_KEYS
        ).groupBy(_CELL_KEYS)
        partials = cells.applyInArrow(
            _compute_cell_divergences,
            "lang string, source string, other string, value bigint",
        )
        symmetrize_expr = "stack(2, source, other, other, source) AS (source, other)"
        pairs = sum_by_key(partials, by=[*_GROUP_KEYS, "other"]).selectExpr(
            "lang", symmetrize_expr, "value"
        )
        rank_window = Window.partitionBy(_GROUP_KEYS).orderBy(desc("value"), "other")
        return pairs.withColumn("rank", row_number().over(rank_window))

    def telling_terms(self, top: int = 10) -> DataFrame:
        """Return the ``top`` terms overrepresented in each source relative to its language, by divergence ``value``.

        ``rank`` starts at 1, with ties broken by term.
        """
        return _select_top_terms(
            self.shares.filter("p > q").selectExpr(
                *_GROUP_KEYS, "term", _TERM_DIVERGENCE_EXPR
            ),
            top,
            _GROUP_KEYS,
        )

    def terms_between(self, source: str, other: str, top: int = 10) -> DataFrame:
        """Return the ``top`` terms by contribution (``value``) to two sources' divergence, per language that has both.

        ``p`` is a term's probability in ``source`` and ``q`` in ``other``. Terms that neither uses are omitted.
        """
        in_pair = col("source").isin(source, other)
        prob = col("p")
        prob_aggs = [
            F.max(when(col("source") == name, prob)) for name in (source, other)
        ]
        seen = (
            self.shares.filter(in_pair)
            .groupBy("lang", "term")
            .agg(*prob_aggs)
            .toDF("lang", "term", "p", "q")
        )
        unseen = (
            self.groups.filter(in_pair)
            .groupBy("lang")
            .agg(*prob_aggs)
            .toDF("lang", "least_p", "least_q")
        )
        terms = lookup_join(seen, materialize(unseen.dropna()), ["lang"])
        terms = terms.withColumns(
            {side: coalesce(side, f"least_{side}") for side in "pq"}
        )
        return _select_top_terms(
            terms.selectExpr("lang", "term", "p", "q", _TERM_DIVERGENCE_EXPR),
            top,
            ["lang"],
        )
