"""A toxicity classifier on character n-grams, scaled by their naive Bayes log-count ratios.

This is the model of Wang and Manning, "Baselines and Bigrams" (2012), with logistic loss. Each feature is a binary
n-gram indicator times the log ratio of its frequency in toxic and clean texts, so regularization mostly shrinks
uninformative n-grams. Features are not length-normalized, so an insult carries the same weight in a long text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, log, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from outskirts.llm.tasks import (
    lengths_to_offsets,
    apply_text_udf,
    cache_per_worker,
    sorted_distinct,
    iter_text_batches,
    clean_text,
)
from outskirts.operators.skew import lookup_join
from outskirts.sources.scratch import materialize
from outskirts.validation import require_integer

NGRAM_LENGTHS = range(3, 8)
BUCKET_BITS = 23
EXAMPLES_PER_TASK = 5000
# Use few partitions: the number of buckets is small, and each ranking task emits its own top-k.
_RANKING_PARTITIONS = 8
# Enumerating all n-grams takes hundreds of bytes of memory per byte of text.
_COUNT_BATCH_BYTES = 1 << 16
# Fibonacci hashing: an odd multiplier near 2^32 divided by the golden ratio mixes an n-gram into the high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def hash_ngram_buckets(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, n-gram hash bucket) pairs, optionally filtered by ``bucket_mask``.

    Texts are lowercased and padded with a space at each end, and control characters are replaced with spaces.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    offsets = lengths_to_offsets(list(map(len, padded)))
    code_points = np.maximum(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32), ord(" ")
    )
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    pairs = []
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            buckets = hashes >> (32 - BUCKET_BITS)
            starts = (
                np.arange(len(buckets))
                if bucket_mask is None
                else np.flatnonzero(bucket_mask.take(buckets))
            )
            rows = np.repeat(
                np.arange(len(padded)), np.diff(np.searchsorted(starts, offsets))
            )
            pairs.append(
                (rows << BUCKET_BITS | buckets[starts])[
                    starts + length <= offsets[rows + 1]
                ]
            )
    distinct_pairs = sorted_distinct(np.concatenate(pairs))
    return distinct_pairs >> BUCKET_BITS, distinct_pairs & ((1 << BUCKET_BITS) - 1)


def _bucket_mask(buckets: np.ndarray) -> np.ndarray:
    mask = np.zeros(1 << BUCKET_BITS, bool)
    mask[buckets] = True
    return mask


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with sorted n-gram ``buckets``, their log-odds ``weights`` and an ``intercept``."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, documents: DataFrame, column: str = "text") -> Column:
        """Return the probability that each text, scored as a whole, is toxic. Null and empty texts get the base rate."""
        get_bucket_mask = cache_per_worker(
            documents.sparkSession, _bucket_mask, self.buckets
        )

        def predict_proba(texts: pa.Array) -> pa.Array:
            rows, buckets = hash_ngram_buckets(texts, get_bucket_mask())
            margins = np.bincount(
                rows, self.weights[np.searchsorted(self.buckets, buckets)], len(texts)
            )
            return pa.array(np.exp(-np.logaddexp(0, -margins - self.intercept)))

        return apply_text_udf(predict_proba, pa.float64(), column)


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample (``text``, ``label``) pairs and deduplicate them, so that many copies of a text count as one example."""
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).cast("double").alias("label")
    ).dropna()
    sample_key = pmod(xxhash64("doc_id"), lit(max(1, valid_labels.count())))
    sampled = materialize(
        valid_labels.where(sample_key < 2 * max_examples)
        .orderBy(sample_key, "doc_id", "label")
        .limit(max_examples)
    )
    examples = lookup_join(documents.select("doc_id", "text"), sampled, ["doc_id"])
    n_partitions = 1 + sampled.count() // EXAMPLES_PER_TASK
    return materialize(
        examples.select(clean_text().alias("text"), "label")
        .distinct()
        .coalesce(n_partitions)
    )


def _log_likelihood(doc_freq: Column, n_texts: int) -> Column:
    """Return the maximized Bernoulli log-likelihood of an n-gram occurring in ``doc_freq`` of ``n_texts`` texts."""
    return sum(
        count * log(greatest(count, lit(1)) / n_texts)
        for count in (doc_freq, n_texts - doc_freq)
    )


def log_count_ratios(
    examples: DataFrame, n_toxic: int, n_clean: int, max_features: int
) -> pa.Table:
    """Return the ``bucket`` and log-count ``ratio`` of the most discriminative n-grams, selected by G-test.

    Ties are broken in favor of the lower bucket.
    """

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << BUCKET_BITS, np.int32)
        for batch in iter_text_batches(batches, _COUNT_BATCH_BYTES):
            rows, buckets = hash_ngram_buckets(batch["text"])
            np.add.at(
                counts,
                2 * buckets + batch["label"].to_numpy().astype(int)[rows],
                np.int32(1),
            )
        clean, toxic = counts.reshape(-1, 2).T
        seen = np.flatnonzero(clean + toxic)
        yield from pa.table(
            {"bucket": seen, "toxic": toxic[seen], "clean": clean[seen]}
        ).to_batches(1 << 16)

    # Each task emits a bucket at most once, so map-side aggregation before the shuffle would gain nothing.
    partial_counts = examples.mapInArrow(
        count_buckets, "bucket bigint, toxic int, clean int"
    ).repartition("bucket")
    counts = partial_counts.groupBy("bucket").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")
    # Split one pseudocount in proportion to class size, so that rare n-grams are not biased toward toxic.
    smoothing = 1 / (n_toxic + n_clean)
    ratio = log((toxic / n_toxic + smoothing) / (clean / n_clean + smoothing))
    pooled = _log_likelihood(toxic + clean, n_toxic + n_clean)
    g_statistic = 2 * (
        _log_likelihood(toxic, n_toxic) + _log_likelihood(clean, n_clean) - pooled
    )
    top_features = (
        counts.coalesce(_RANKING_PARTITIONS)
        .orderBy(g_statistic.desc(), "bucket")
        .limit(max_features)
    )
    return (
        top_features.select("bucket", ratio.alias("ratio")).toArrow().sort_by("bucket")
    )


def _build_feature_vectors(
    examples: DataFrame, buckets: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask = _bucket_mask(buckets)
        for batch in iter_text_batches(batches):
            rows, matched_buckets = hash_ngram_buckets(batch["text"], mask)
            offsets, indices = np.searchsorted(
                rows, np.arange(len(batch) + 1)
            ), np.searchsorted(buckets, matched_buckets)
            sparse_type = np.zeros(len(batch), np.int8)
            size = np.full(len(batch), len(buckets), np.int32)
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values)
                for values in (indices.astype(np.int32), ratios[indices])
            ]
            vectors = pa.StructArray.from_arrays(
                [sparse_type, size, *list_arrays], vector_type.names
            )
            yield pa.record_batch(
                {"features": vectors.cast(vector_type), "label": batch["label"]}
            )

    vector_type = to_arrow_type(VectorUDT.sqlType())
    return examples.mapInArrow(
        vectorize, StructType().add("features", VectorUDT()).add("label", "double")
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_features: int = 4096,
    penalty: float = 3.0,
    sparsity: float = 0.5,
) -> ToxicityModel:
    """Train on the ``text`` of at most ``max_examples`` rows of ``labels`` (``doc_id``, ``toxic``), sampled by hash.

    The model keeps at most ``max_features`` n-grams. ``penalty`` is the elastic net regularization strength relative
    to the summed loss. ``sparsity`` is the L1 share of that penalty, with the rest L2. The L1 term drops n-grams that
    a few toxic examples share by chance.

    Label rows with a null or no matching document are ignored. Duplicate examples count once; conflicting ones are
    both kept. If either class has no examples, the model is intercept-only and predicts the smoothed toxic rate,
    or 0 if there are no toxic examples.
    """
    if not 0 <= sparsity <= 1:
        raise ValueError(f"sparsity must be from 0 to 1, got {sparsity!r}")
    require_integer("max_examples", max_examples, at_least=1)
    require_integer("max_features", max_features, at_least=1)
    examples = _sample_examples(documents, labels, max_examples)
    n_toxic, n_clean = examples.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    features = (
        log_count_ratios(examples, n_toxic, n_clean, max_features)
        if n_toxic and n_clean
        else []
    )
    if len(features) == 0:
        log_odds = float(np.log((n_toxic + 1) / (n_clean + 1))) if n_toxic else -np.inf
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), log_odds)
    buckets = features["bucket"].to_numpy()
    ratios = features["ratio"].to_numpy()
    vectors = materialize(_build_feature_vectors(examples, buckets, ratios))
    # Standardizing the features would undo the log-count ratio scaling.
    estimator = LogisticRegression(
        regParam=penalty / (n_toxic + n_clean),
        elasticNetParam=sparsity,
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    model = estimator.fit(
        vectors.coalesce(1 + (n_toxic + n_clean) // EXAMPLES_PER_TASK)
    )
    weights = model.coefficients.toArray() * ratios
    return ToxicityModel(buckets[weights != 0], weights[weights != 0], model.intercept)
