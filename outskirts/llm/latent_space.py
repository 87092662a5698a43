"""Latent semantic analysis of passages: TF-IDF over hashed words, reduced by a distributed randomized SVD.

The decomposition follows Halko, Martinsson and Tropp, "Finding Structure with Randomness" (2011). Each task multiplies
its passages by a tall-and-skinny matrix and Spark sums the partial products, so only matrices with one row per hash
bucket are ever collected to the driver.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from outskirts.llm.cosine_index import normalize_in_place
from outskirts.llm.tasks import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_text_batches,
    utf8_bytes,
)
from outskirts.llm.words import hash_words
from outskirts.sources.scratch import materialize

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
OVERSAMPLING = 8
# Padding for passage positions outside the text. Word hashes are non-negative, so it cannot collide; its bucket is -1.
NO_WORD = -1
# Up to this vocabulary size, each task builds the Gram matrix, which is much faster than multiplying passage blocks.
PAIR_TABLE_WORDS = 6000
_ROW_BATCH_SIZE = 128
_STRIPE_SIZE = 256


class HashedTexts(NamedTuple):
    """Word hashes for a batch of texts. The hashes of text ``i`` are ``words[bounds[i]:bounds[i + 1]]``."""

    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "HashedTexts":
        """Hash the words of each text, ignoring case and punctuation."""
        hashes, offsets = hash_words(texts)
        return cls((hashes >> 1).view(np.int64), offsets)

    def row(self, index: int) -> np.ndarray:
        """Return the word hashes of the text at ``index``."""
        return self.words[self.bounds[index] : self.bounds[index + 1]]

    def excerpts(
        self, starts: np.ndarray, width: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return a row of ``width`` word hashes per start position, padded with ``NO_WORD`` outside ``[low, high)``."""
        positions = starts[:, None] + np.arange(width)
        in_bounds = (positions >= low[:, None]) & (positions < high[:, None])
        return np.where(in_bounds, self.words.take(positions, mode="clip"), NO_WORD)

    def strides(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split all texts into strides of ``STRIDE`` words.

        Return each stride's text index and start position, and the indices of the strides that begin a passage.
        A passage is two consecutive strides, so passages overlap by half.
        """
        lengths = np.diff(self.bounds)
        offsets = lengths_to_offsets(
            np.where(lengths > 0, np.maximum(2, -(-lengths // STRIDE)), 0)
        )
        rows = offsets_to_segment_ids(offsets)
        starts = self.bounds[rows] + (np.arange(len(rows)) - offsets[rows]) * STRIDE
        return rows, starts, np.flatnonzero(rows[1:] == rows[:-1])

    def sections(self) -> tuple[np.ndarray, np.ndarray]:
        """Split each text evenly into as few passages as possible, and return their text indices and word hashes."""
        lengths = np.diff(self.bounds)
        counts = -(-lengths // PASSAGE_WORDS)
        rows = offsets_to_segment_ids(lengths_to_offsets(counts))
        indices = np.arange(len(rows)) - lengths_to_offsets(counts)[rows]
        starts, ends = (
            self.bounds[rows] + i * lengths[rows] // counts[rows]
            for i in (indices, indices + 1)
        )
        return rows, self.excerpts(starts, PASSAGE_WORDS, starts, ends)


def hash_to_bucket(word_hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to its bucket."""
    return word_hashes >> (63 - BUCKET_BITS)


class LatentSpace(NamedTuple):
    """Each bucket's ``idf`` and row of ``loadings``. The last entry of both is a zero sentinel for missing words."""

    idf: np.ndarray
    row_of: np.ndarray
    loadings: np.ndarray

    def project(
        self, passages: np.ndarray, word_weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Project the TF-IDF vector of each row of word hashes into the latent space.

        The projection is linear, so the vectors of a passage's parts sum to the vector of the passage.
        If given, ``word_weights`` scales each word's contribution.
        """
        rows = self.row_of[hash_to_bucket(passages)]
        vectors = np.empty((len(rows), self.loadings.shape[1]), np.float32)
        for start in range(0, len(rows), _ROW_BATCH_SIZE):
            chunk = slice(start, start + _ROW_BATCH_SIZE)
            word_vectors = self.loadings.take(rows[chunk].T, axis=0)
            if word_weights is not None:
                word_vectors *= word_weights[chunk].T[:, :, None]
            word_vectors.sum(axis=0, out=vectors[chunk])
        return vectors


def _sum_partial_arrays(
    df: DataFrame,
    partial_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum one partial array per partition, aggregating in stripes so that no single task receives every full array."""

    def emit_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets = np.append(np.arange(0, size, _STRIPE_SIZE), size)
        values = pa.ListArray.from_arrays(
            offsets, partial_fn(batches).astype(np.float64).ravel()
        )
        yield pa.record_batch({"start": offsets[:-1], "values": values})

    total = vector_to_array(Summarizer.sum(array_to_vector("values")))
    sums = (
        df.mapInArrow(emit_stripes, "start bigint, values array<double>")
        .groupBy("start")
        .agg(total.alias("values"))
    )
    values = (
        sums.toArrow().sort_by("start")["values"].combine_chunks().flatten().to_numpy()
    )
    return values if len(values) else np.zeros(size)


def count_passage_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each bucket's document frequency over non-overlapping passages, and the total number of passages."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(BUCKETS + 1, np.int64)
        for batch in iter_text_batches(batches):
            buckets = np.sort(
                hash_to_bucket(HashedTexts.of(batch["text"]).sections()[1]).astype(
                    np.int32
                ),
                axis=1,
            )
            counts[:-1] += np.bincount(
                buckets[np.diff(buckets, axis=1, prepend=NO_WORD) > 0],
                minlength=BUCKETS,
            )
            counts[-1] += len(buckets)
        return counts

    counts = np.rint(_sum_partial_arrays(texts, count_partition, BUCKETS + 1))
    return counts[:-1], int(counts[-1])


def _split_into_passages(texts: DataFrame, weight: float) -> DataFrame:
    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            buckets = hash_to_bucket(
                HashedTexts.of(batch["text"]).sections()[1]
            ).astype(np.int32)
            rows = pa.Array.from_buffers(
                pa.binary(4 * PASSAGE_WORDS),
                len(buckets),
                [None, pa.py_buffer(buckets)],
            )
            yield pa.record_batch({"buckets": rows.cast(pa.binary())})

    return texts.mapInArrow(split_partition, "buckets binary").withColumn(
        "weight", lit(weight)
    )


def _decode_buckets(batch: pa.RecordBatch) -> np.ndarray:
    """Decode a row of buckets per passage. They are binary, which Spark groups and stores much faster than arrays."""
    return (
        utf8_bytes(batch["buckets"].cast(pa.binary()))[0]
        .view(np.int32)
        .reshape(-1, PASSAGE_WORDS)
    )


def _accumulate_gram_matrix(
    gram: np.ndarray, word_ids: np.ndarray, idf: np.ndarray, weights: np.ndarray
) -> None:
    """Add the lower triangle of ``A.T @ A`` to ``gram`` in place, with the diagonal halved.

    Each row of ``word_ids`` is a passage, given as column indices of A, with -1 for missing words.
    """
    # Sort the longest passages first and padding last, so the valid words at each position form a leading slice.
    order = np.argsort((word_ids < 0).sum(axis=1))
    word_ids = np.sort(word_ids[order], axis=1).T[::-1].copy()
    values = idf.take(word_ids)
    prior_counts = np.zeros(word_ids.shape, np.int8)
    for pos in range(1, PASSAGE_WORDS):
        prior_counts[pos] = (prior_counts[pos - 1] + 1) * (
            word_ids[pos] == word_ids[pos - 1]
        )
    squared_norms = ((2 * prior_counts + 1) * values * values).sum(axis=0)
    values *= np.sqrt(weights[order] / np.maximum(squared_norms, 1e-12)).astype(
        np.float32
    )
    for pos, n_valid in enumerate((word_ids >= 0).sum(axis=1)):
        products = values[: pos + 1, :n_valid] * values[pos, :n_valid]
        products[-1] /= 2
        flat_indices = (
            word_ids[: pos + 1, :n_valid] * len(gram) + word_ids[pos, :n_valid]
        )
        np.add.at(gram.ravel(), flat_indices.ravel(), products.ravel())


def _gram_product(
    passages: DataFrame, idf: np.ndarray, row_of: np.ndarray, thin: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ thin``. Each row of A is a passage's TF-IDF vector, scaled to a squared norm of ``weight``."""
    broadcast = passages.sparkSession.sparkContext.broadcast(
        (idf, row_of, thin.astype(np.float32))
    )
    shape = thin.shape

    def multiply_gram(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        bucket_idf, rows, factor = broadcast.value
        word_idf = np.append(bucket_idf[rows >= 0], bucket_idf[-1])
        gram = np.zeros((len(factor), len(factor)), np.float32)
        for batch in batches:
            _accumulate_gram_matrix(
                gram,
                rows.take(_decode_buckets(batch)),
                word_idf,
                batch["weight"].to_numpy(),
            )
        return gram @ factor + gram.T @ factor

    def multiply_blocks(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        bucket_idf, rows, factor = broadcast.value
        product = np.zeros(shape)
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                chunk = batch[start : start + _ROW_BATCH_SIZE]
                buckets = _decode_buckets(chunk).ravel()
                word_ids, columns = np.unique(rows[buckets], return_inverse=True)
                block = np.zeros((len(chunk), len(word_ids)), np.float32)
                np.add.at(
                    block,
                    (np.arange(len(buckets)) // PASSAGE_WORDS, columns),
                    bucket_idf[buckets],
                )
                block = block[:, word_ids >= 0]
                word_ids = word_ids[word_ids >= 0]
                scale = chunk["weight"].to_numpy() / np.maximum(
                    (block * block).sum(axis=1), 1e-12
                )
                product[word_ids] += block.T @ (
                    scale[:, None].astype(np.float32) * (block @ factor[word_ids])
                )
        return product

    return _sum_partial_arrays(
        passages,
        multiply_gram if len(thin) <= PAIR_TABLE_WORDS else multiply_blocks,
        thin.size,
    ).reshape(shape)


def randomized_svd(
    multiply: Callable[[np.ndarray], np.ndarray], columns: int, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and right singular vectors of A, using two multiplications by ``A.T @ A``."""
    random_matrix = np.random.default_rng(0).standard_normal(
        (columns, min(columns, rank + OVERSAMPLING))
    )
    basis, _ = np.linalg.qr(multiply(random_matrix))
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ multiply(basis))
    return (
        np.sqrt(np.maximum(eigenvalues[::-1][:rank], 0)),
        basis @ eigenvectors[:, ::-1][:, :rank],
    )


def fit_latent_space(
    corpus: DataFrame, targets: DataFrame, rank: int, sample_passages: int | None = None
) -> LatentSpace:
    """Fit a latent space for matching the ``text`` of the targets against the ``text`` of the corpus.

    IDF is computed over the whole corpus. The SVD uses every distinct target and corpus passage, unless
    ``sample_passages`` limits the corpus to roughly that many. Corpus passages supply background word co-occurrence,
    and their total weight is capped at that of the target passages. The vocabulary is limited to the targets' words.

    Components shared by many passages are down-weighted, so that language and topic alone do not produce a match. A
    low-rank projection captures little of a rare word, so each word vector is rescaled to have its IDF as its norm
    (Husbands, Simon and Ding, "Term Norm Distribution and Its Effects on Latent Semantic Indexing").
    """
    frequencies, n_passages = count_passage_frequencies(corpus)
    idf = np.append(np.log((n_passages + 2) / (frequencies + 1)), 0).astype(np.float32)
    target_passages = materialize(_split_into_passages(targets, 1.0).distinct())
    vocabulary = np.flatnonzero(count_passage_frequencies(targets)[0])
    row_of = np.full(BUCKETS + 1, -1, np.int32)
    row_of[vocabulary] = np.arange(len(vocabulary))
    if len(vocabulary) == 0:
        return LatentSpace(idf, row_of, np.zeros((1, 1), np.float32))

    if sample_passages is not None and sample_passages < n_passages:
        corpus = corpus.filter(
            pmod(xxhash64("text"), lit(max(1, n_passages))) < sample_passages
        )
        n_passages = sample_passages
    corpus_weight = min(1.0, target_passages.count() / max(1, n_passages))
    passages = materialize(
        target_passages.union(_split_into_passages(corpus, corpus_weight).distinct())
    )
    singular_values, components = randomized_svd(
        lambda thin: _gram_product(passages, idf, row_of, thin), len(vocabulary), rank
    )
    loadings = idf[vocabulary, None] * normalize_in_place(
        components / np.maximum(singular_values, 1)
    )
    return LatentSpace(
        idf,
        row_of,
        np.vstack([loadings, np.zeros(len(singular_values))]).astype(np.float32),
    )
