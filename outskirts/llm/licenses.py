"""Detect license names and notices by n-gram diagonal voting, using only built-in DataFrame functions.

Every word n-gram in a text is hashed and joined to an index of template n-grams. A hit between text position ``p``
and template position ``q`` votes for the diagonal ``p - q``. An exact match puts all its votes on one diagonal, and
each inserted or deleted word shifts the remaining votes to an adjacent one, so nearby diagonals are merged into spans.
A span with enough votes is verified by computing the edit distance between the template and the document's words.

The n-grams are short enough that any match within the edit budget keeps at least one intact (Ukkonen, "Approximate
String-Matching with q-grams and Maximal Matches", 1992), so the results equal those of an exhaustive sliding search.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    exists,
    explode,
    expr,
    get,
    inline,
    lag,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from outskirts.llm.tasks import clean_text
from outskirts.operators.skew import lookup_join
from outskirts.sources.scratch import materialize

NGRAM_SIZE = 3
# Spans are verified in chunks of this many end positions, which bounds the work per row however wide a span is.
PIECE_ENDS = 512
MAX_TEMPLATE_CHARACTERS = 4 << 20
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"
# Each cell of the edit distance matrix is encoded as distance * _EDIT_COST + the alignment's start position.
_EDIT_COST = 1 << 32


class Template(NamedTuple):
    """A text to search for. ``min_score`` is the minimum word-level similarity; 1 requires an exact match."""

    label: str
    text: str
    min_score: float = 1.0


def _words(text: Column) -> Column:
    return regexp_extract_all(
        translate(text, _ALPHABET.upper(), _ALPHABET), lit(_WORD_PATTERN), 0
    )


def _ngram_hash() -> Column:
    """Hash the n-gram of ``gram_words`` words starting at ``position``."""
    size = col("gram_words")
    return xxhash64(
        size,
        *(when(size > k, get("words", col("position") + k)) for k in range(NGRAM_SIZE)),
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    if (
        not 0
        < sum(len(template.text) for template in templates)
        <= MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"templates are broadcast, and must hold 1 to {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    labels, texts, scores = zip(*templates)
    if not all(0 < score <= 1 for score in scores):
        raise ValueError("the min_score of a template must be above 0 and at most 1")
    columns = {
        "label": list(labels),
        "text": list(texts),
        "min_score": list(map(float, scores)),
    }
    templates_df = spark.range(len(templates), numPartitions=1).select(
        col("id").cast("int").alias("template"),
        *(
            get(lit(values), col("id").cast("int")).alias(name)
            for name, values in columns.items()
        ),
    )
    return templates_df.withColumn("words", _words(col("text"))).selectExpr(
        "template",
        "label",
        "words",
        "size(words) AS length",
        "int((1 - min_score) * length + 1e-9) AS edits",
        f"int(least({NGRAM_SIZE}, length div (edits + 1))) AS gram_words",
    )


def _find_ngram_hits(texts: DataFrame, templates: DataFrame) -> DataFrame:
    """Scan the texts once, returning a row per matching n-gram and, for each document, one row with ``n_words`` set."""
    ngram_sizes = sorted(templates.agg(collect_set("gram_words")).first()[0])
    if ngram_sizes[0] == 0:
        raise ValueError("every template needs at least one word")
    ngram_words = F.slice("words", col("position") + 1, col("gram_words"))
    ngram_index = templates.select("*", posexplode("words").alias("position", "word"))
    ngram_index = (
        ngram_index.filter("position + gram_words <= length")
        .groupBy(_ngram_hash().alias("gram"))
        .agg(
            F.min(ngram_words).alias("spelling"),
            collect_list(
                struct("template", "edits", col("position").alias("offset"))
            ).alias("places"),
        )
    )
    ngrams = texts.select("row", _words(col("text")).alias("words"))
    ngrams = ngrams.select("*", posexplode_outer("words").alias("position", "word"))
    ngrams = ngrams.withColumn("gram_words", explode(lit(ngram_sizes))).withColumn(
        "gram", _ngram_hash()
    )
    is_first_ngram = (coalesce("position", lit(0)) == 0) & (
        col("gram_words") == ngram_sizes[0]
    )
    return (
        ngrams.join(broadcast(ngram_index), "gram", "left")
        .filter(col("places").isNotNull() | is_first_ngram)
        .select(
            "row",
            when(is_first_ngram, F.size("words").cast("long")).alias("n_words"),
            "position",
            when(col("spelling") == ngram_words, col("places")).alias("places"),
        )
    )


def _find_candidate_spans(hits: DataFrame, templates: DataFrame) -> DataFrame:
    """Merge nearby diagonals into spans from ``low`` to ``high``, keeping those with enough votes for a match."""
    votes = hits.select("row", "position", inline("places")).withColumn(
        "diagonal", expr("position - offset")
    )
    diagonals = votes.groupBy("row", "template", "edits", "diagonal").agg(
        F.size(collect_set("offset")).alias("n")
    )
    window = Window.partitionBy("row", "template").orderBy("diagonal")
    is_new_span = col("diagonal") - lag("diagonal").over(window) > 2 * col("edits")
    with_span_ids = diagonals.withColumn("jumps", is_new_span).withColumn(
        "span", count_if("jumps").over(window)
    )
    aggs = (
        F.sum("n").alias("votes"),
        F.min("diagonal").alias("low"),
        F.max("diagonal").alias("high"),
    )
    spans = (
        with_span_ids.groupBy("row", "template", "span")
        .agg(*aggs)
        .join(broadcast(templates), "template")
    )
    # q-gram lemma: each edit invalidates at most gram_words n-grams.
    return spans.filter("votes > length - gram_words * (edits + 1)").select(
        "row", "template", "low", "high"
    )


def _best_alignments(template: Column, excerpt: Column) -> Column:
    """Return the encoded cell of the best full-template alignment for each end position in the excerpt, from 0.

    Uses the algorithm of Sellers (1980). The matrix is filled by antidiagonal, since the cells on one are independent.
    """
    length = F.size(template)

    def next_antidiagonal(state: Column, step: Column) -> Column:
        def compute_cell(left: Column, row: Column) -> Column:
            mismatch = (get(template, row - 1) != get(excerpt, step - row - 1)).cast(
                "long"
            )
            indel_cost = least(left, get(state["last"], row - 1)) + _EDIT_COST
            best_cost = least(
                get(state["before"], row - 1) + mismatch * _EDIT_COST, indel_cost
            )
            return when(row == 0, step.cast("long")).otherwise(best_cost)

        ends = when(
            step > length, array_append(state["ends"], state["last"][length])
        ).otherwise(state["ends"])
        cells = transform(state["last"], compute_cell)
        return struct(
            state["last"].alias("before"), cells.alias("last"), ends.alias("ends")
        )

    null_cells = array_repeat(lit(None).cast("long"), length + 1)
    initial = struct(
        null_cells.alias("before"),
        null_cells.alias("last"),
        F.slice(null_cells, 1, 0).alias("ends"),
    )
    return aggregate(
        sequence(lit(0), length + F.size(excerpt) + 1), initial, next_antidiagonal
    )["ends"]


def _find_fuzzy_matches(
    texts: DataFrame, spans: DataFrame, templates: DataFrame
) -> DataFrame:
    """Return each fuzzy match's ``start``, ``end`` and ``distance``. Only texts with a span are tokenized again."""
    chunks = spans.selectExpr(
        "row",
        "template",
        "high + length + edits AS last_end",
        f"explode(sequence(low + length - edits, high + length + edits, {PIECE_ENDS})) AS first_end",
    )
    chunks = materialize(
        chunks.groupBy("row").agg(
            collect_list(struct(*chunks.columns[1:])).alias("pieces")
        )
    )
    candidates = lookup_join(texts, chunks.select("row"), ["row"], "left_semi").join(
        chunks, "row"
    )
    exploded = candidates.select(
        "row", _words(col("text")).alias("own"), "pieces"
    ).selectExpr("*", "inline(pieces)")
    excerpts = exploded.join(broadcast(templates), "template").selectExpr(
        "row",
        *templates.columns,
        "first_end",
        f"least(last_end + 1, first_end + {PIECE_ENDS}) AS stop",
        "int(length div 2) AS reach",
        "greatest(0, first_end - reach - length - edits) AS origin",
        "slice(own, origin + 1, stop + reach - origin) AS excerpt",
    )
    words = col("words")
    excerpt = col("excerpt")
    radius = col("reach")
    prefiltered = excerpts.filter(F.size(array_except(words, excerpt)) <= col("edits"))
    aligned = prefiltered.withColumn(
        "cells", explode(array(_best_alignments(words, excerpt)))
    )
    alignments = aligned.select(
        "*", posexplode("cells").alias("place", "cell")
    ).selectExpr(
        "*",
        f"origin + cell % {_EDIT_COST} AS start",
        "origin + place AS end",
        f"cell div {_EDIT_COST} AS distance",
    )

    def is_better_neighbor(offset: Column) -> Column:
        distance = shiftright(get("cells", col("place") + offset), 32)
        return coalesce(
            distance < col("distance") + (offset > 0).cast("int"), lit(False)
        )

    is_valid = expr("distance <= edits AND end >= first_end AND end < stop")
    return alignments.filter(
        is_valid & ~exists(sequence(-radius, radius), is_better_neighbor)
    )


def scan_licenses(documents: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches`` of every row, with matches sorted by position.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each match has ``start`` and
    exclusive ``end`` word offsets, the ``template``'s list index, its ``label``, and a ``score`` of 1 minus the edits
    per template word. Matches may overlap, but when fuzzy matches of one template end within half its length of each
    other, only the best is kept, with ties going to the longest.

    A null or empty text has no words and no matches. Null and duplicate ids are preserved, and each row gets the
    matches of its own text. The texts are scanned twice, and shuffled only if too many have a candidate span for
    their ids to be broadcast.
    """
    templates_df = _build_template_table(documents.sparkSession, templates)
    row_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    texts = documents.select(row_key.alias("row"), clean_text().alias("text"))
    hits = materialize(_find_ngram_hits(texts, templates_df))
    spans = materialize(_find_candidate_spans(hits, templates_df)).join(
        broadcast(templates_df), "template"
    )
    # Exact matches need no verification: every n-gram on their single diagonal was already compared word for word.
    exact = spans.filter("edits = 0").selectExpr(
        "*", "low AS start", "low + length AS end", "0 AS distance"
    )
    match_expr = "struct(start + 0L AS start, end + 0L AS end, template, label, 1 - distance / length AS score) AS match"
    fuzzy = _find_fuzzy_matches(texts, spans.filter("edits > 0"), templates_df)
    matches = exact.selectExpr("row", match_expr).union(
        fuzzy.selectExpr("row", match_expr)
    )
    matches_by_row = matches.groupBy("row").agg(
        sort_array(collect_set("match")).alias("matches")
    )
    result = hits.dropna(subset="n_words").join(matches_by_row, "row", "left")
    return result.select(
        "row.doc_id", "n_words", coalesce("matches", array()).alias("matches")
    )
