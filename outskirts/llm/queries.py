"""Predefined ``(spark, data_dir)`` queries that run each operator on a full table with its standard settings.

``data_dir`` contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    xxhash64,
)

from outskirts.llm import license_templates
from outskirts.llm.decontamination import find_contamination, is_contaminated
from outskirts.llm.divergence import SourceAudit
from outskirts.llm.embedding_dedup import cluster_embeddings
from outskirts.llm.encoding import vocabulary_path
from outskirts.llm.filter_audit import FilterAudit
from outskirts.llm.filters import common_filters
from outskirts.llm.identifiers import PII_KINDS
from outskirts.llm.licenses import scan_licenses
from outskirts.llm.main_text import extract_main_text
from outskirts.llm.packing import pack_sequences, explode_pieces
from outskirts.llm.sanitize import sanitize
from outskirts.llm.sharding import assign_shards
from outskirts.llm.simhash import cluster_by_simhash
from outskirts.llm.token_counts import count_tokens
from outskirts.llm.token_files import read_tokens, write_tokens
from outskirts.llm.toxicity import ToxicityModel, fit_toxicity
from outskirts.sources.scratch import new_scratch_path

SEQUENCE_LENGTH = 1024
TOXICITY_THRESHOLD = 0.3
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
MIN_COSINE = 0.9
NUM_SHARDS = 16


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with all its columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each document's ``start``, ``n_tokens`` and ``ids_crc32``."""
    path = new_scratch_path(spark, "tokens")
    documents = read_corpus_table(spark, data_dir, "documents")
    num_partitions = max(1, documents.rdd.getNumPartitions())
    write_tokens(
        documents,
        path,
        vocabulary_path("word_bpe_49k.json"),
        end_id=1,
        shards=num_partitions,
    )

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            checksums = [
                zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in batch["ids"]
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return read_tokens(spark, path).mapInArrow(compute_checksums, schema)


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack documents into 1,024-token sequences and return one row per piece, with its ``ids`` and their checksum."""
    sequences = pack_sequences(
        documents,
        vocabulary_path("byte_bpe_50k.json"),
        end_id=0,
        length=SEQUENCE_LENGTH,
    )
    return explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing, with a checksum of its token IDs."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents")).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of its PII spans, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return sanitize(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_KINDS
        ),
        sha2(format_spans(filter_spans(*PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items, and maximum overlap and evidence."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        is_contaminated().alias("contaminated"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
        *(
            coalesce(array_max(f"matches.{name}"), lit(0.0)).alias(name)
            for name in ("overlap", "evidence")
        ),
    )


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the labels of 75% of the documents, holding out the rest."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``held_out`` flag, toxicity ``score`` and thresholded ``predicted`` label."""
    documents = read_corpus_table(spark, data_dir, "documents")
    score = train_toxicity_model(spark, data_dir).score(documents)
    scored = documents.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash ``fingerprint`` and the ``component_id`` of its cluster."""
    clusters = cluster_by_simhash(
        read_corpus_table(spark, data_dir, "documents"),
        SHINGLE_WORDS,
        MAX_HAMMING_DISTANCE,
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``n_tokens`` under the best unigram segmentation with a 32,000-piece vocabulary."""
    return count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        vocabulary_path("piece_bpe_32k.model"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count at cosine similarity >= 0.9, its cluster, and whether to keep it."""
    return cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where each document mentions a license family, the labels of all its matches, and their best score."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    family_matches = F.filter(
        "matches",
        lambda match: match["template"] < len(license_templates.LICENSE_FAMILIES),
    )
    return scan_licenses(
        read_corpus_table(spark, data_dir, "documents"),
        license_templates.DEFAULT_TEMPLATES,
    ).select(
        "doc_id",
        "n_words",
        size(family_matches).cast("long").alias("n_base"),
        array_min(family_matches["start"]).alias("first_word"),
        array_max(family_matches["start"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank, per language and source, the divergences from other sources and the ten most distinctive terms."""
    audit = SourceAudit(read_corpus_table(spark, data_dir, "documents"))
    pairs = audit.divergences().selectExpr(
        "lang", "source", "'pair' AS part", "other AS item", "value", "rank"
    )
    return pairs.union(
        audit.telling_terms().selectExpr(
            "lang", "source", "'term'", "term", "value", "rank"
        )
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a ``shard`` and ``slot`` across 16 size-balanced shards, co-locating identical texts.

    ``size`` is the byte length of the text plus a separator, and ``law`` records that shards are balanced by bytes.
    ``grown_shard`` is null because changing the shard count requires repacking.
    """
    text = coalesce("text", lit(""))
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    assigned = assign_shards(
        documents, col("size"), col("text_hash"), col("doc_id"), shards=NUM_SHARDS
    )
    return assigned.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of the five common filters for each source, filter order and step.

    Each row counts the kept, removed and redundant documents, and the documents lost per label.
    """
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    audit = FilterAudit.of(documents, common_filters(), coalesce("source", lit("")))
    report = audit.report(
        {
            "good_lost": labels.filter("quality = 1"),
            "toxic_lost": labels.filter("toxic = 1"),
        }
    )
    return report.withColumn("filter_order", array_join("filter_order", ""))
