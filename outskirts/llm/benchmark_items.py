"""Word weighting for benchmark items, and exact matching for items with too little content for alignment.

Words are weighted by IDF. A shared instruction or template does not identify any single item, so the weight of a word
in an n-gram shared by ``n`` distinct items is scaled by ``1 / n``.
"""

import math
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count_distinct, explode, xxhash64

from outskirts.llm.latent_space import PASSAGE_WORDS, HashedTexts, hash_to_bucket
from outskirts.llm.tasks import apply_text_udf, offsets_to_segment_ids

NGRAM_SIZE = 6
ANSWER_WINDOW_WORDS = 2 * PASSAGE_WORDS
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_PREFILTER_SLOTS = 1 << 20
_NGRAM_HASHES_TYPE = pa.list_(pa.int64())


def _hash_ngrams(words: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a polynomial hash of every n-gram of ``ngram_size`` words."""
    hashes = words
    for offset in range(1, ngram_size):
        hashes = hashes[:-1] * _HASH_MULTIPLIER + words[offset:]
    return hashes


def _hash_batch_ngrams(batch: pa.Array) -> pa.Array:
    words, bounds = HashedTexts.of(batch)
    return pa.array(
        [_hash_ngrams(words[start:end], NGRAM_SIZE) for start, end in pairwise(bounds)],
        _NGRAM_HASHES_TYPE,
    )


def find_shared_ngrams(items: DataFrame) -> DataFrame:
    """Return each n-gram hash (``phrase``) shared by distinct item texts, with its ``n_items`` and ``blocks``."""
    hashed = items.select(
        "block",
        apply_text_udf(_hash_batch_ngrams, _NGRAM_HASHES_TYPE, "text").alias("phrases"),
    )
    ngrams = hashed.withColumn("wording", xxhash64("phrases")).withColumn(
        "phrase", explode("phrases")
    )
    aggregates = count_distinct("wording").alias("n_items"), collect_set("block").alias(
        "blocks"
    )
    return ngrams.groupBy("phrase").agg(*aggregates).filter("n_items > 1")


def _uniqueness_weights(texts: HashedTexts, shared_ngrams: pa.Table) -> np.ndarray:
    """Return ``1 / n`` per word, where ``n`` is the highest item count of any n-gram that covers the word."""
    max_counts = np.ones(len(texts.words))
    if len(shared_ngrams):
        ngrams, n_items = (
            shared_ngrams.sort_by("phrase")[name].to_numpy()
            for name in ("phrase", "n_items")
        )
        hashes = _hash_ngrams(texts.words, NGRAM_SIZE)
        item_idx = offsets_to_segment_ids(texts.bounds)
        indices = np.searchsorted(ngrams, hashes) % len(ngrams)
        starts = np.flatnonzero(
            (ngrams[indices] == hashes)
            & (item_idx[: len(hashes)] == item_idx[NGRAM_SIZE - 1 :])
        )
        for offset in range(NGRAM_SIZE):
            max_counts[starts + offset] = np.maximum(
                max_counts[starts + offset], n_items[indices[starts]]
            )
    return 1 / max_counts


def is_phrase_nearby(
    phrase: np.ndarray, words: np.ndarray, start: int, end: int
) -> bool:
    """Check whether a phrase occurs within ``ANSWER_WINDOW_WORDS`` words before ``start`` or after ``end``."""
    window_size = ANSWER_WINDOW_WORDS + len(phrase)
    windows = words[max(0, start - window_size) : start], words[end : end + window_size]
    return len(phrase) > 0 and any(
        phrase.tobytes() in window.tobytes() for window in windows
    )


class BenchmarkBlock:
    """A block of benchmark items, split into ``sections``.

    Each section is a row of word hashes, with matching rows in ``shares`` (uniqueness weights) and ``weights``
    (IDF times uniqueness). ``own_words`` and ``weight`` are the per-item sums of those two matrices.
    """

    def __init__(self, rows: pa.Table, shared_ngrams: pa.Table, idf: np.ndarray):
        self.ids = rows["item_id"].to_pylist()
        self.idf = idf
        self.texts, self.answers = (
            HashedTexts.of(rows[name].combine_chunks()) for name in ("text", "answer")
        )
        self.item_of, self.sections = self.texts.sections()
        self.shares = np.zeros(self.sections.shape, np.float32)
        self.shares[self.sections >= 0] = _uniqueness_weights(self.texts, shared_ngrams)
        self.weights = idf[hash_to_bucket(self.sections)] * self.shares
        # Sum in the same order as the alignment does, so that a complete copy has an overlap of exactly 1.
        self.section_weight = self.weights.cumsum(axis=1)[:, -1]
        self.own_words = np.bincount(self.item_of, self.shares.sum(axis=1), len(rows))
        self.weight = np.bincount(self.item_of, self.section_weight, len(rows))

    def surprise(self, words: np.ndarray) -> float:
        """Return the surprisal (negative log probability) of a passage containing these words consecutively."""
        # IDF is the surprisal of a word anywhere in a passage. Every word after the first also has a fixed position.
        return float(self.idf[hash_to_bucket(words)].sum()) + max(
            0, len(words) - 1
        ) * math.log(PASSAGE_WORDS)


class ExactMatchIndex:
    """Index for verbatim matching of the items in ``item_indices``, anchored on each item's highest-weight n-gram."""

    def __init__(self, items: BenchmarkBlock, item_indices: np.ndarray):
        self.items = items
        weights = items.weights[items.sections >= 0]
        self._anchors: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(
            lambda: defaultdict(list)
        )
        for item in item_indices:
            span = slice(*items.texts.bounds[item : item + 2])
            length = min(NGRAM_SIZE, span.stop - span.start)
            offset = int(np.convolve(weights[span], np.ones(length), "valid").argmax())
            self._anchors[length][
                int(_hash_ngrams(items.texts.words[span], length)[offset])
            ].append((item, offset))
        # Prefilter on the low hash bits: few n-grams share them with an anchor, and only those are looked up.
        self._sieve = np.zeros(_PREFILTER_SLOTS, bool)
        self._sieve[
            [
                anchor % _PREFILTER_SLOTS
                for anchors in self._anchors.values()
                for anchor in anchors
            ]
        ] = True

    def find(self, texts: HashedTexts) -> dict[tuple[int, int], bool]:
        """Map each ``(row, item)`` pair with a verbatim match to whether the item's answer occurs near a match."""
        matches = {}
        for length, anchors in self._anchors.items():
            hashes = _hash_ngrams(texts.words, length)
            positions = np.flatnonzero(
                self._sieve.take(hashes & (_PREFILTER_SLOTS - 1))
            )
            for row, position in zip(
                np.searchsorted(texts.bounds, positions, side="right") - 1, positions
            ):
                for item, offset in anchors.get(hashes[position], ()):
                    words = texts.row(row)
                    item_words = self.items.texts.row(item)
                    start = position - texts.bounds[row] - offset
                    end = start + len(item_words)
                    if (
                        start >= 0
                        and not matches.get((row, item))
                        and np.array_equal(words[start:end], item_words)
                    ):
                        matches[row, item] = is_phrase_nearby(
                            self.items.answers.row(item), words, start, end
                        )
        return matches
