"""Detect benchmark items in a corpus, including paraphrased ones.

Every document is split into overlapping passages, which are projected into a latent space. A cosine index over the
benchmark sections retrieves candidates for each passage. Each candidate is aligned with the passage's context window
by weighted longest common subsequence (LCS), and accepted alignments are extended to the item's adjacent sections.
Aligned weights are summed per item, and the surrounding text is searched for the item's answer. The texts are never
shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    concat,
    exists,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from outskirts.llm.benchmark_items import (
    ANSWER_WINDOW_WORDS,
    BenchmarkBlock,
    ExactMatchIndex,
    find_shared_ngrams,
)
from outskirts.llm.cosine_index import CosineIndex, chunk_rows, normalize_in_place
from outskirts.llm.latent_space import (
    NO_WORD,
    PASSAGE_WORDS,
    STRIDE,
    HashedTexts,
    LatentSpace,
    fit_latent_space,
)
from outskirts.llm.tasks import (
    apply_text_udf,
    cache_per_worker,
    sorted_distinct,
    unique_column_name,
    clean_text,
)
from outskirts.sources.scratch import materialize
from outskirts.validation import require_integer

BLOCK_BYTES = 8 << 20
CLOSING_WORDS = 4
# Sections below this fraction of their item's top section weight are boilerplate: not indexed, only found by extension.
LEADING_SHARE = 0.1
_PASSAGE_BATCH_SIZE = 1 << 14
_PAIR_BATCH_SIZE = 1024
_WORD_SLOTS = 1024
# The (passage, section) offsets to try when extending an alignment forward or backward.
_NEIGHBOR_OFFSETS = np.mgrid[-3:4, -1:2].reshape(2, -1)
_MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "evidence": pa.float64(),
        "cosine": pa.float64(),
        "answered": pa.bool_(),
    }
)

# Maps each (passage, section) pair to its alignment weight.
Alignments = dict[tuple[int, int], float]


@dataclass(frozen=True)
class SearchConfig:
    """Retrieval settings and match thresholds. No setting depends on the size of the corpus.

    The latent space has ``rank`` dimensions and is fitted on the benchmark and the whole corpus; for a quick trial,
    ``sample_passages`` fits it on about that many corpus passages. A passage's candidates are the sections with cosine
    similarity of at least ``min_cosine`` in its ``probes`` nearest inverted lists. The threshold is lowered for
    sections shorter than a passage, because even an exact copy of one has a lower similarity.

    A section aligns if at least ``section_overlap`` of its weight appears in order. An item matches if its aligned
    sections cover ``min_overlap`` of its weight, or ``answered_overlap`` with the answer nearby, or the equivalent of
    ``ample_words`` item-specific words. Items with fewer than ``min_words`` item-specific words, or a weight below
    ``min_evidence``, require an exact match. A document is contaminated if a match's evidence reaches ``min_evidence``.
    """

    min_cosine: float = 0.42
    probes: int = 48
    section_overlap: float = 0.4
    min_overlap: float = 0.55
    answered_overlap: float = 0.4
    ample_words: int = 40
    min_words: int = 8
    min_evidence: float = 12.0
    rank: int = 128
    sample_passages: int | None = None

    def __post_init__(self):
        require_integer("probes", self.probes, at_least=1)
        require_integer("rank", self.rank, at_least=1)


def weighted_lcs(
    sections: np.ndarray, weights: np.ndarray, excerpts: np.ndarray
) -> np.ndarray:
    """Return the maximum weight of a common subsequence of each row's section and excerpt."""
    scores = np.zeros((excerpts.shape[1] + 1, len(excerpts)), np.float32)
    excerpts = excerpts.T.copy()
    for word, weight in zip(sections.T.copy(), weights.T.copy()):
        scores[1:] = np.maximum(scores[1:], scores[:-1] + (excerpts == word) * weight)
        # A prefix maximum with doubling steps is vectorized over whole rows, unlike NumPy's built-in accumulate.
        for step in 1 << np.arange((len(excerpts) - 1).bit_length()):
            scores[step:] = np.maximum(scores[step:], scores[:-step])
    return scores[-1]


class _Passages:
    """Overlapping passages of a batch of texts, each with its row index and starting word offset."""

    def __init__(self, texts: HashedTexts):
        self.texts = texts
        rows, starts, self._opening = texts.strides()
        self.rows, self.starts = rows[self._opening], starts[self._opening]
        halves = texts.excerpts(starts, STRIDE, starts, texts.bounds[rows + 1])
        # Append an empty half-passage as padding for positions beyond either end of a text.
        self._halves, window = np.vstack(
            [halves, np.full(STRIDE, NO_WORD)]
        ), self._opening[:, None] + np.arange(-1, 3)
        self._nearby = np.where(
            np.append(rows, -1)[window] == self.rows[:, None], window, -1
        )

    def vectors(self, passages: np.ndarray, space: LatentSpace) -> np.ndarray:
        """Return unit vectors in the latent space. A half shared by two passages is projected only once."""
        first_ids = self._opening[passages]
        half_ids = sorted_distinct(np.concatenate([first_ids, first_ids + 1]))
        halves = space.project(self._halves.take(half_ids, axis=0))
        return normalize_in_place(
            (halves[:-1] + halves[1:]).take(
                np.searchsorted(half_ids, first_ids), axis=0
            )
        )

    def around(self, passages: np.ndarray) -> np.ndarray:
        """Return each passage's context window: its words plus half a passage on either side."""
        return self._halves.take(self._nearby[passages], axis=0).reshape(
            -1, 2 * PASSAGE_WORDS
        )

    def is_near(self, passage: int, phrase: np.ndarray) -> bool:
        """Return whether a phrase occurs in a passage or within ``ANSWER_WINDOW_WORDS`` words of it."""
        row = self.rows[passage]
        start = self.starts[passage]
        margin = ANSWER_WINDOW_WORDS + len(phrase)
        text_start, text_end = self.texts.bounds[row : row + 2]
        window = self.texts.words[
            max(text_start, start - margin) : min(
                text_end, start + PASSAGE_WORDS + margin
            )
        ]
        return phrase.tobytes() in window.tobytes()


class BenchmarkMatcher:
    """Indexes one block of benchmark items and matches batches of texts against it."""

    def __init__(
        self,
        item_table: pa.Table,
        shared_ngrams: pa.Table,
        space: LatentSpace,
        config: SearchConfig,
    ):
        self.space, self.search = space, config
        self.items = items = BenchmarkBlock(item_table, shared_ngrams, space.idf)
        is_exact_only = (items.own_words < config.min_words) | (
            items.weight < config.min_evidence
        )
        self.quotations = ExactMatchIndex(
            items, np.flatnonzero(is_exact_only & (items.own_words > 0))
        )
        max_section_weight = np.zeros(len(item_table))
        np.maximum.at(max_section_weight, items.item_of, items.section_weight)
        is_informative = (
            items.section_weight >= LEADING_SHARE * max_section_weight[items.item_of]
        )
        self.indexed = np.flatnonzero(is_informative & ~is_exact_only[items.item_of])
        self.index = CosineIndex(self._vectors(self.indexed))
        fill_ratio = (
            np.maximum(items.shares[self.indexed].sum(axis=1), config.min_words)
            / PASSAGE_WORDS
        )
        self.min_cosines = (config.min_cosine * np.sqrt(fill_ratio)).astype(np.float32)
        self._slots = (items.sections & (_WORD_SLOTS - 1)).astype(np.int16)

    def _vectors(self, sections: np.ndarray) -> np.ndarray:
        return normalize_in_place(
            self.space.project(
                self.items.sections[sections], self.items.shares[sections]
            )
        )

    def _held_weights(
        self, batch: _Passages, passages: np.ndarray, sections: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on each pair's alignment weight, from the section's words in the context window."""
        is_new = np.diff(passages, prepend=-1) != 0
        offsets = (np.cumsum(is_new)[:, None] - 1) * _WORD_SLOTS
        bitmap = np.zeros(is_new.sum() * _WORD_SLOTS, bool)
        bitmap[
            (batch.around(passages[is_new]) & (_WORD_SLOTS - 1)) + offsets[is_new]
        ] = True
        is_present = bitmap.take(self._slots.take(sections, axis=0) + offsets)
        return (
            np.einsum("ij,ij->i", is_present, self.items.weights.take(sections, axis=0))
            * 1.0001
        )

    def _align(
        self, batch: _Passages, passages: np.ndarray, sections: np.ndarray
    ) -> Alignments:
        """Align (passage, section) pairs and return those that reach ``section_overlap``."""
        items, aligned = self.items, {}
        cutoffs = self.search.section_overlap * items.section_weight[sections]
        chunks = chunk_rows(np.argsort(passages), _PAIR_BATCH_SIZE)
        candidates = [
            idx[self._held_weights(batch, passages[idx], sections[idx]) >= cutoffs[idx]]
            for idx in chunks
        ]
        for idx in filter(
            len, chunk_rows(np.concatenate(candidates), _PAIR_BATCH_SIZE)
        ):
            section_ids = sections[idx]
            weights = weighted_lcs(
                items.sections[section_ids],
                items.weights[section_ids],
                batch.around(passages[idx]),
            )
            mask = weights >= cutoffs[idx]
            aligned.update(
                zip(
                    zip(passages[idx][mask].tolist(), section_ids[mask].tolist()),
                    weights[mask].tolist(),
                )
            )
        return aligned

    def _retrieve(self, batch: _Passages) -> Alignments:
        aligned = {}
        for chunk in chunk_rows(np.arange(len(batch.rows)), _PASSAGE_BATCH_SIZE):
            hits = self.index.search(
                batch.vectors(chunk, self.space), self.min_cosines, self.search.probes
            )
            for queries, neighbors in hits:
                aligned |= self._align(batch, chunk[queries], self.indexed[neighbors])
        return aligned

    def _extend(self, batch: _Passages, seeds: Alignments) -> Alignments:
        """Extend the seed alignments to neighboring passages and sections until no more pairs align."""
        aligned, frontier, item_of = dict(seeds), list(seeds), self.items.item_of
        while frontier:
            passages, sections = np.array(frontier[-_PAIR_BATCH_SIZE:]).T[:, :, None]
            del frontier[-_PAIR_BATCH_SIZE:]
            adj_passages = np.clip(
                passages + _NEIGHBOR_OFFSETS[0], 0, len(batch.rows) - 1
            )
            adj_sections = np.clip(sections + _NEIGHBOR_OFFSETS[1], 0, len(item_of) - 1)
            valid = (batch.rows[adj_passages] == batch.rows[passages]) & (
                item_of[adj_sections] == item_of[sections]
            )
            pairs = {
                p
                for p in zip(adj_passages[valid].tolist(), adj_sections[valid].tolist())
                if p not in aligned
            }
            new_alignments = (
                self._align(batch, *np.array(list(pairs)).T) if pairs else {}
            )
            aligned |= new_alignments
            frontier += new_alignments
        return aligned

    def _cosines(self, batch: _Passages, found: Alignments) -> Iterator[float]:
        for pairs in filter(len, chunk_rows(np.array(list(found)), _PAIR_BATCH_SIZE)):
            passages, sections = pairs.T
            yield from (
                batch.vectors(passages, self.space) * self._vectors(sections)
            ).sum(axis=1).tolist()

    def _aligned_matches(self, batch: _Passages) -> Iterator[tuple]:
        items = self.items
        config = self.search
        by_item = defaultdict(list)
        aligned = self._extend(batch, self._retrieve(batch))
        for ((passage, section), weight), cosine in zip(
            aligned.items(), self._cosines(batch, aligned)
        ):
            by_item[batch.rows[passage], items.item_of[section]].append(
                (section, weight, passage, cosine)
            )
        for (row, item), item_alignments in by_item.items():
            sections, weights, passages, cosines = zip(*sorted(item_alignments))
            # After sorting, the dict keeps the highest-weight alignment of each section.
            weight = np.cumsum(list(dict(zip(sections, weights)).values()))[-1]
            overlap = weight / items.weight[item]
            answer = items.answers.row(item)
            answer_phrase = (
                answer if len(answer) else items.texts.row(item)[-CLOSING_WORDS:]
            )
            answered = any(
                batch.is_near(passage, answer_phrase) for passage in passages
            )
            has_high_overlap = (
                overlap >= config.min_overlap
                or overlap * items.own_words[item] >= config.ample_words
            )
            if has_high_overlap or answered and overlap >= config.answered_overlap:
                yield row, item, overlap, weight + answered * items.surprise(
                    answer
                ), max(cosines), answered

    def _quoted_matches(self, texts: HashedTexts) -> Iterator[tuple]:
        for (row, item), answered in self.quotations.find(texts).items():
            text_score, answer_score = (
                self.items.surprise(x.row(item))
                for x in (self.items.texts, self.items.answers)
            )
            yield row, item, 1.0, text_score + answered * answer_score, 1.0, answered

    def matches(self, batch: pa.Array) -> pa.Array:
        """Return the list of benchmark item matches for each text."""
        texts = HashedTexts.of(batch)
        row_matches = [[] for _ in range(len(batch))]
        for row, item, *match in (
            *self._aligned_matches(_Passages(texts)),
            *self._quoted_matches(texts),
        ):
            row_matches[row].append((self.items.ids[item], *match))
        return pa.array(row_matches, pa.list_(_MATCH_TYPE))


def _match_block(
    items: DataFrame,
    ngrams: DataFrame,
    block: int,
    space: LatentSpace,
    config: SearchConfig,
) -> Column:
    block_items = items.filter(col("block") == block).toArrow().sort_by("text")
    block_ngrams = (
        ngrams.filter(array_contains("blocks", block)).drop("blocks").toArrow()
    )
    get_matcher = cache_per_worker(
        items.sparkSession, BenchmarkMatcher, block_items, block_ngrams, space, config
    )
    return apply_text_udf(
        lambda texts: get_matcher().matches(texts), pa.list_(_MATCH_TYPE), "text"
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = SearchConfig(),
    matches: str = "matches",
) -> DataFrame:
    """Add a ``matches`` column that lists the benchmark items found in each document's ``text``, by ``item_id``.

    The benchmark has ``item_id``, ``text`` and optionally ``answer``; an aligned item without an answer uses its last
    words instead. Each match has ``overlap`` (the fraction of the item's weight that was found), ``cosine`` (the
    highest section similarity) and an ``answered`` flag. Its ``evidence`` is the negative log probability that a
    passage contains the matched words, so an item like "of the" is listed but scores low; see ``is_contaminated``.

    Case and punctuation are ignored. Null and empty texts never match, on either side. Duplicate documents are
    preserved, and duplicate items count once. Other columns pass through, but an existing column with the name given
    in ``matches`` is replaced.

    The benchmark is broadcast in blocks of about ``BLOCK_BYTES``. Each block takes one pass over the corpus, which is
    materialized between passes.
    """
    answer = clean_text("answer") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        col("item_id").cast("long"), clean_text().alias("text"), answer.alias("answer")
    )
    corpus = documents.select(clean_text().alias("text"))
    space = fit_latent_space(
        corpus, items.select("text"), config.rank, config.sample_passages
    )
    total_bytes = (
        items.agg(F.sum(octet_length("text") + octet_length("answer") + 8)).first()[0]
        or 0
    )
    n_blocks = 1 + total_bytes // BLOCK_BYTES
    items = items.withColumn("block", pmod(xxhash64(*items.columns), lit(n_blocks)))
    shared_ngrams = materialize(find_shared_ngrams(items))
    for block in range(n_blocks):
        matches_expr = _match_block(items, shared_ngrams, block, space, config)
        if block:
            documents = materialize(documents)
            matches_expr = concat(col(matches), matches_expr)
        documents = documents.withColumn(
            matches, sort_array(array_distinct(matches_expr))
        )
    return documents


def is_contaminated(
    config: SearchConfig = SearchConfig(), matches: str = "matches"
) -> Column:
    """Return a predicate that is true if any match from ``find_contamination`` reaches ``min_evidence``."""
    return exists(matches, lambda match: match["evidence"] >= config.min_evidence)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Filter out contaminated documents, preserving all columns."""
    tmp_col = unique_column_name(documents, "matches")
    return (
        find_contamination(documents, benchmark, config, tmp_col)
        .filter(~is_contaminated(config, tmp_col))
        .drop(tmp_col)
    )
