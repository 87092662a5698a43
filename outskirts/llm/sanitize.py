"""Redact PII and the terms that could be used to re-identify it.

Masking an address is of little use if its owner's rare name appears next to it. Following Sánchez and Batet,
"C-sanitized: A Privacy Model for Document Redaction and Sanitization" (2016), a term's disclosure of a protected
entity is their pointwise mutual information divided by the entity's information content. It is 1 if the term never
occurs without the entity. Both quantities come from corpus-wide document frequencies. A term above the disclosure
threshold is generalized to its prefix, or removed if the prefix is also above it. See ``disclosure`` for the counting.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_intdigest

from outskirts.llm.disclosure import compute_max_disclosures
from outskirts.llm.identifiers import (
    PII_PREFILTER_PATTERN,
    Span,
    extract_digits,
    find_identifiers,
)
from outskirts.llm.tasks import (
    apply_text_udf,
    offsets_to_segment_ids,
    sorted_distinct,
    iter_text_batches,
    unique_column_name,
    utf8_bytes,
    clean_text,
)
from outskirts.llm.words import TokenizedTexts, split_words
from outskirts.operators.frames import sum_by_key
from outskirts.operators.skew import salted_join
from outskirts.sources.scratch import materialize

STEM_LENGTH = 3
BROADCAST_BYTES = 8 << 20
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_TERMS_TYPE = pa.list_(pa.string())
_NEARBY_PAIRS_TYPE = pa.list_(
    pa.struct([("entity", pa.int64()), ("term", pa.string())])
)
_ENTITY_TERMS_SCHEMA = pa.schema(
    [
        ("entities", pa.list_(pa.int64())),
        ("terms", _TERMS_TYPE),
        ("near", _NEARBY_PAIRS_TYPE),
    ]
)
_RESULT_TYPE = pa.struct([("rewritten", pa.string()), ("spans", pa.list_(_SPAN_TYPE))])


@dataclass(frozen=True)
class RedactionPolicy:
    """Defines the protected entities and the maximum disclosure allowed for a term.

    Entities are all detected identifiers plus the words or phrases in ``protected``. A term co-occurs with an entity if
    both appear in the same document, and must do so in at least ``min_documents`` documents to count as evidence. For
    an entity in fewer documents, counts alone would flag every rare word in those documents, so it is scored only
    against nearby name candidates: words within ``near_words`` on either side that start with a non-lowercase letter.

    Terms are redacted only in documents that mention an entity, or in all documents if ``everywhere`` is set.
    """

    max_disclosure: float = 0.9
    min_documents: int = 3
    near_words: int = 5
    protected: tuple[str, ...] = ()
    everywhere: bool = False

    def mentions(self, texts: pa.Array) -> dict[int, tuple[str, list[Span]]]:
        """Map the index of each row that contains an entity to its text and entity spans."""
        pattern = "|".join(
            map(re.escape, sorted(filter(None, self.protected), key=len, reverse=True))
        )
        candidate_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, "" if pattern else PII_PREFILTER_PATTERN)
        )
        mentions_by_row = {}
        for row, text in zip(
            candidate_rows.to_pylist(), texts.take(candidate_rows).to_pylist()
        ):
            matches = (
                re.finditer(rf"(?<!\w)(?:{pattern})(?!\w)", text, re.IGNORECASE)
                if pattern
                else ()
            )
            if spans := find_identifiers(text) + [
                Span("protected", *match.span()) for match in matches
            ]:
                mentions_by_row[row] = text, sorted(spans, key=lambda span: span.start)
        return mentions_by_row


def _redact_spans(text: str, spans: list[Span], blank: bool = False) -> str:
    """Replace sorted spans with placeholders, or with equally many spaces if ``blank``. Overlapping spans are merged."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        parts.append(text[cursor:start])
        if blank:
            parts.append(" " * (end - max(start, cursor)))
        elif start >= cursor:
            parts.append(
                f"{text[start : start + STEM_LENGTH]}*"
                if kind == "generalized"
                else f"[{kind.upper()}]"
            )
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _hash_entity(text: str, span: Span) -> int:
    """Hash an entity's normalized value, so formatting variants match and the counts contain no raw identifiers."""
    value = text[span.start : span.end].lower()
    return (
        xxh64_intdigest(
            f"{span.kind}:{extract_digits(value) if span.kind in ('card', 'phone') else value}".encode()
        )
        >> 1
    )


class _TermBatch:
    """A batch of tokenized texts, excluding entity spans. Each word yields two terms: itself and its stem."""

    def __init__(self, texts: list[str], spans: list[list[Span]]):
        masked = [
            _redact_spans(text, row_spans, blank=True) if row_spans else text
            for text, row_spans in zip(texts, spans)
        ]
        self._blanked = masked
        self._texts = pa.array(masked, pa.string())
        self.words: TokenizedTexts = split_words(self._texts)
        vocabulary = self.words.distinct
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, STEM_LENGTH), "*", ""
        )
        stems = stems.dictionary_encode()
        self.names = pa.concat_arrays([vocabulary, stems.dictionary])
        self.stem_of = len(vocabulary) + stems.indices.to_numpy()

    def among(self, codes: np.ndarray) -> np.ndarray:
        """Return the distinct term codes of the given words and their stems."""
        return sorted_distinct(np.concatenate([codes, self.stem_of[codes]]))

    def of_row(self, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a row's word codes with their start and end offsets in code points."""
        row_slice = slice(*self.words.bounds[row : row + 2])
        data, bounds = utf8_bytes(self._texts)
        continuations = np.flatnonzero(
            data[bounds[row] : bounds[row + 1]] & 0xC0 == 0x80
        )
        starts = self.words.starts[row_slice] - bounds[row]
        ends = self.words.ends[row_slice] - bounds[row]
        return self.words.codes[row_slice], *(
            pos - np.searchsorted(continuations, pos) for pos in (starts, ends)
        )

    def names_near(
        self, row: int, spans: list[Span], reach: int
    ) -> Iterator[tuple[Span, int]]:
        """Yield ``(span, word code)`` for each name candidate within ``reach`` words of a span in the row."""
        codes, starts, _ = self.of_row(row)
        for span, next_word in zip(
            spans, np.searchsorted(starts, [span.start for span in spans]).tolist()
        ):
            window = slice(max(0, next_word - reach), next_word + reach)
            for code, start in zip(codes[window].tolist(), starts[window].tolist()):
                if (
                    first_char := self._blanked[row][start]
                ).isalpha() and not first_char.islower():
                    yield span, code

    def document_counts(self) -> np.ndarray:
        """Return each term's document frequency within the batch."""
        row_word_pairs = sorted_distinct(
            offsets_to_segment_ids(self.words.bounds) << 32 | self.words.codes
        )
        codes = row_word_pairs & 0xFFFFFFFF
        stem_codes = (
            sorted_distinct(row_word_pairs - codes + self.stem_of[codes]) & 0xFFFFFFFF
        )
        return np.bincount(
            np.concatenate([codes, stem_codes]), minlength=len(self.names)
        )


def _count_document_frequencies(
    texts: pa.Array, policy: RedactionPolicy
) -> pa.RecordBatch:
    """Count the texts that contain each term. The row with a null term holds the total number of texts."""
    mentions = policy.mentions(texts)
    terms = _TermBatch(
        texts.to_pylist(),
        [mentions[row][1] if row in mentions else [] for row in range(len(texts))],
    )
    vocabulary = pa.concat_arrays([terms.names, pa.nulls(1, terms.names.type)])
    return pa.record_batch(
        {"term": vocabulary, "n_term": np.append(terms.document_counts(), len(texts))}
    )


def _extract_entities_and_terms(
    texts: pa.Array, policy: RedactionPolicy
) -> pa.RecordBatch:
    """Extract the distinct ``entities``, ``terms`` and ``near`` entity-term pairs of each text that has an entity."""
    mentions = policy.mentions(texts).values()
    terms = _TermBatch([text for text, _ in mentions], [spans for _, spans in mentions])
    records = []
    vocabulary = terms.names.to_numpy(zero_copy_only=False)
    for row, (text, spans) in enumerate(mentions):
        entity_ids = {span: _hash_entity(text, span) for span in spans}
        nearby = terms.names_near(row, spans, policy.near_words)
        pairs = {
            (entity_ids[span], vocabulary[term])
            for span, word in nearby
            for term in (word, terms.stem_of[word])
        }
        term_codes = terms.among(
            terms.words.codes[slice(*terms.words.bounds[row : row + 2])]
        )
        records.append(
            {
                "entities": sorted(set(entity_ids.values())),
                "terms": vocabulary[term_codes],
                "near": sorted(pairs),
            }
        )
    return pa.RecordBatch.from_pylist(records, _ENTITY_TERMS_SCHEMA)


def term_disclosures(
    documents: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    above: float | None = None,
) -> DataFrame:
    """Return each ``term`` that the policy scores against an entity, with its maximum ``disclosure`` over all entities.

    Terms are lowercased words and their generalizations, such as ``kow*``. Each input row counts as one document. An
    entity that appears in every document has no information to disclose. Passing ``above`` returns the same rows as
    filtering the result on that threshold, but is much cheaper.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _count_document_frequencies(batch["text"], policy)
            for batch in iter_text_batches(batches)
        )

    def extract_entity_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _extract_entities_and_terms(batch["text"], policy)
            for batch in iter_text_batches(batches)
        )

    texts = documents.select(clean_text().alias("text"))
    counts = materialize(
        sum_by_key(
            texts.mapInArrow(count_terms, "term string, n_term bigint"), by=["term"]
        ).where("n_term > 1")
    )
    n_documents = counts.where("term IS NULL").agg(F.sum("n_term")).first()[0] or 1
    entity_terms = texts.mapInArrow(
        extract_entity_terms, from_arrow_schema(_ENTITY_TERMS_SCHEMA)
    )
    return compute_max_disclosures(
        entity_terms, counts, n_documents, policy.min_documents, above
    )


def _select_in_scope(
    texts: pa.Array, policy: RedactionPolicy
) -> tuple[dict[int, tuple[str, list[Span]]], _TermBatch]:
    """Return the rows eligible for redaction under the policy, along with their terms."""
    rows = policy.mentions(texts)
    if policy.everywhere:
        rows = {
            row: rows.get(row, (text, [])) for row, text in enumerate(texts.to_pylist())
        }
    return rows, _TermBatch(
        [text for text, _ in rows.values()], [spans for _, spans in rows.values()]
    )


def _sanitize_batch(
    texts: pa.Array, policy: RedactionPolicy, revealing_terms: frozenset[str]
) -> pa.Array:
    rows, terms = _select_in_scope(texts, policy)
    is_revealing = np.fromiter(
        map(revealing_terms.__contains__, terms.names.to_numpy(zero_copy_only=False)),
        bool,
    )
    results = [(None, [])] * len(texts)
    for i, (row, (text, spans)) in enumerate(rows.items()):
        codes, starts, ends = terms.of_row(i)
        for word in np.flatnonzero(is_revealing[codes]):
            can_generalize = (
                ends[word] - starts[word] > STEM_LENGTH
                and not is_revealing[terms.stem_of[codes[word]]]
            )
            spans.append(
                Span(
                    "generalized" if can_generalize else "removed",
                    int(starts[word]),
                    int(ends[word]),
                )
            )
        spans.sort(key=lambda span: span.start)
        results[row] = _redact_spans(text, spans) if spans else None, list(
            map(tuple, spans)
        )
    return pa.array(results, _RESULT_TYPE)


def _join_revealing_terms(
    documents: DataFrame, revealing_terms: DataFrame, policy: RedactionPolicy, name: str
) -> DataFrame:
    """Add a column listing each document's revealing terms, using joins that are not bound by the broadcast limit."""

    def extract_terms(texts: pa.Array) -> pa.Array:
        rows, terms = _select_in_scope(texts, policy)
        row_terms = {
            row: terms.names.take(terms.among(terms.of_row(i)[0]))
            for i, row in enumerate(rows)
        }
        return pa.array(
            [
                row_terms[row].to_pylist() if row in row_terms else []
                for row in range(len(texts))
            ],
            _TERMS_TYPE,
        )

    join_key = xxhash64("text").alias("text_hash")
    doc_terms = materialize(
        documents.select(
            join_key,
            explode(apply_text_udf(extract_terms, _TERMS_TYPE, "text")).alias("term"),
        )
    )
    matched_terms = (
        salted_join(doc_terms, revealing_terms, ["term"])
        .groupBy("text_hash")
        .agg(collect_set("term").alias("terms"))
    )
    joined = salted_join(
        documents.select(join_key, struct("*").alias("row")),
        matched_terms,
        ["text_hash"],
        "left",
    )
    return joined.select("row.*", col("terms").alias(name))


def sanitize(
    documents: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    spans: str = "spans",
) -> DataFrame:
    """Redact the ``text`` column and add a ``spans`` column listing the redactions, sorted by start offset.

    Each span has a ``kind`` and ``start`` and ``end`` offsets in code points of the original text. Entities become
    placeholders such as ``[EMAIL]``, 'generalized' words become prefixes such as ``Kow*``, and 'removed' words become
    ``[REMOVED]``. Texts without spans, including nulls, are unchanged. Duplicate rows are preserved and each counts as
    evidence. Other columns pass through, except that an existing column with the name given in ``spans`` is replaced.

    The revealing terms are broadcast if they fit within ``BROADCAST_BYTES`` and joined otherwise, with the same result.
    """
    revealing_terms = materialize(
        term_disclosures(documents, policy, policy.max_disclosure).select("term")
    )
    result_col = unique_column_name(documents, f"{spans}_result")
    if (
        revealing_terms.agg(F.sum(octet_length("term") + 1)).first()[0] or 0
    ) <= BROADCAST_BYTES:
        broadcast_terms = documents.sparkSession.sparkContext.broadcast(
            frozenset(revealing_terms.toArrow()["term"].to_pylist())
        )
        sanitized = apply_text_udf(
            lambda texts: _sanitize_batch(texts, policy, broadcast_terms.value),
            _RESULT_TYPE,
            "text",
        )
    else:

        def sanitize_with_joined_terms(texts: pa.Array, terms: pa.Array) -> pa.Array:
            return _sanitize_batch(
                texts, policy, frozenset(terms.flatten().to_pylist())
            )

        documents = _join_revealing_terms(
            documents, revealing_terms, policy, result_col
        )
        sanitized = apply_text_udf(
            sanitize_with_joined_terms, _RESULT_TYPE, "text", col(result_col)
        )
    output_cols = {
        "text": coalesce(col(result_col)["rewritten"], "text"),
        spans: col(result_col)["spans"],
    }
    return (
        documents.withColumn(result_col, sanitized)
        .withColumns(output_cols)
        .drop(result_col)
    )
