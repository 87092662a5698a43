"""Word count operators. Each document has a unique ``doc_id`` and a ``text`` column; null text yields no tokens."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    inline,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from outskirts.functions.aggregates import total
from outskirts.functions.text import distinct_tokens, split_tokens
from outskirts.operators.frames import count_rows, top_n_per_group
from outskirts.operators.skew import salted_join, sample_for_skew
from outskirts.validation import require_integer

DIRECT = "direct"
BUCKETED_STRATEGIES = ("map_salt", "group_salt", "partition")
STRATEGIES = (DIRECT, *BUCKETED_STRATEGIES)


def tokenize(documents: DataFrame) -> DataFrame:
    """Return one row per token with ``doc_id``, a 1-based ``token_no`` and ``word``."""
    tokens = documents.select(
        "doc_id", posexplode(split_tokens()).alias("token_no", "word")
    )
    return tokens.withColumn("token_no", col("token_no").cast("long") + 1)


def explode_tokens(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode documents into one ``word`` row per token, retaining the ``keep`` columns."""
    return documents.select(*keep, explode(split_tokens()).alias("word"))


def term_counts(
    documents: DataFrame, keep: Sequence[str] = ("doc_id",), terms: Column | None = None
) -> DataFrame:
    """Return the count ``n`` of each ``word`` per document, using the ``terms`` array instead of tokens if given.

    Each document's tokens are sorted and run-length encoded, which avoids a shuffle and a hash table.
    """
    tokens, ends = col("tokens"), col("ends")
    run_ends = F.filter(
        sequence(lit(1), array_size(tokens)),
        lambda end: ~get(tokens, end - 1).eqNullSafe(get(tokens, end)),
    )
    runs = transform(
        ends,
        lambda end, run_index: struct(
            get(tokens, end - 1).alias("word"),
            (end - coalesce(get(ends, run_index - 1), lit(0))).cast("long").alias("n"),
        ),
    )
    return (
        documents.select(
            *keep,
            sort_array(split_tokens() if terms is None else terms).alias("tokens"),
        )
        .withColumn("ends", run_ends)
        .select(*keep, inline(runs))
    )


def partial_counts(documents: DataFrame, strategy: str, buckets: int) -> DataFrame:
    """Split each word's count into ``buckets`` partial sums to avoid skew from frequent words.

    All occurrences of a word in one document go to the same bucket. ``map_salt`` salts tokens as they are emitted,
    ``group_salt`` salts the per-document counts, and ``partition`` uses the document's partition ID.
    Salts are hash-based rather than random, so task retries are deterministic.
    """
    require_integer("buckets", buckets, at_least=1)
    if strategy not in BUCKETED_STRATEGIES:
        raise ValueError(
            f"strategy must be one of {BUCKETED_STRATEGIES}, got {strategy!r}"
        )
    if strategy == "group_salt":
        counts = term_counts(documents)
    else:
        counts = explode_tokens(documents, ["doc_id"]).withColumn("n", lit(1))
    salt = (
        spark_partition_id() if strategy == "partition" else xxhash64("doc_id", "word")
    )
    return (
        counts.withColumn("bucket", pmod(salt, buckets))
        .groupBy("word", "bucket")
        .agg(total("n").alias("n"))
    )


def word_counts(
    documents: DataFrame, strategy: str = DIRECT, buckets: int = 8
) -> DataFrame:
    """Return the corpus-wide count ``n`` of each ``word``. All ``STRATEGIES`` produce the same result."""
    if strategy == DIRECT:
        return count_rows(explode_tokens(documents), "n", ["word"])
    return (
        partial_counts(documents, strategy, buckets)
        .groupBy("word")
        .agg(total("n").alias("n"))
    )


def bucketed_word_counts(
    documents: DataFrame, strategy: str = "map_salt", buckets: int = 8
) -> DataFrame:
    """Return ``word_counts`` with each word's partial sums in a ``bucket_counts`` array."""
    bucket_counts = array(
        *(total("n", col("bucket") == bucket_id) for bucket_id in range(buckets))
    )
    partial_sums = partial_counts(documents, strategy, buckets)
    return partial_sums.groupBy("word").agg(
        total("n").alias("n"), bucket_counts.alias("bucket_counts")
    )


def top_words(documents: DataFrame, limit: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the most frequent words in each group, with their document frequency."""
    counts = (
        term_counts(documents, by)
        .groupBy(*by, "word")
        .agg(total("n").alias("n"), count("*").alias("n_documents"))
    )
    ranked = top_n_per_group(counts, limit, [desc("n"), "word"], by)
    return ranked.select(*by, "place", "word", "n", "n_documents")


def compute_tf_idf(documents: DataFrame) -> DataFrame:
    """Return ``term_counts`` with each word's document frequency and unsmoothed TF-IDF ``weight``."""
    doc_freq = count_rows(
        documents.select(explode(distinct_tokens()).alias("word")),
        "n_documents",
        ["word"],
    )
    n_texts = documents.agg(count("text")).scalar()
    idf = doc_freq.withColumn("rarity", log(n_texts / col("n_documents")))
    sample = term_counts(sample_for_skew(documents))
    terms = salted_join(
        term_counts(documents), idf, ["word"], sample=sample, salt="doc_id"
    )
    return terms.select(
        "doc_id", "word", "n", "n_documents", (col("n") * col("rarity")).alias("weight")
    )


def documents_to_points(documents: DataFrame) -> DataFrame:
    """Map each document with non-null text to a point: ``x`` is its token count, ``y`` its distinct word count."""
    return documents.filter(col("text").isNotNull()).select(
        "doc_id",
        array_size(split_tokens()).cast("double").alias("x"),
        array_size(distinct_tokens()).cast("double").alias("y"),
    )
