"""Store a tokenized corpus in Parquet, laid out for selective reads of a few documents or only their lengths.

``<path>/tokens`` has one row per document, in shards range-partitioned by ``doc_id``. Token ids are an array column.
Row group and page sizes are set explicitly, and the page index holds min/max values of ``doc_id`` and token offsets.
``<path>/shards`` records each shard's start offset in the global token stream. It is written last.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from outskirts.llm.encoding import broadcast_encoder
from outskirts.llm.tasks import clean_text
from outskirts.operators.frames import add_running_total
from outskirts.operators.skew import lookup_join
from outskirts.validation import require_integer

_DOCUMENT_SCHEMA = "doc_id bigint, shard_offset bigint, shard_end bigint, n_tokens bigint, ids array<int>"
_SHARD_SCHEMA = "shard bigint, shard_tokens bigint, shard_start bigint"
# Dictionary encoding suits Zipf-distributed ids. When it is disabled, v2 pages store integers as bit-packed deltas.
_PARQUET_ENCODING_OPTIONS = {
    "dictionary": {"parquet.enable.dictionary": "true", "parquet.writer.version": "v1"},
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "v2"},
}


@dataclass(frozen=True)
class FileLayout:
    """Parquet layout settings. A page is the smallest unit that a selective read decodes."""

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_documents: int = 128
    compression: str = "zstd"

    def options(self) -> dict[str, str]:
        """Return the options for Spark's Parquet writer."""
        if self.encoding not in _PARQUET_ENCODING_OPTIONS:
            raise ValueError(
                f"encoding must be one of {sorted(_PARQUET_ENCODING_OPTIONS)}, got {self.encoding!r}"
            )
        return {
            **_PARQUET_ENCODING_OPTIONS[self.encoding],
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.row.count.limit": str(self.page_documents),
            "parquet.page.size.row.check.min": "1",
            "compression": self.compression,
        }


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shards: int,
    layout: FileLayout = FileLayout(),
) -> None:
    """Tokenize every ``text``, append ``end_id``, and write the token ids to a new directory, sorted by ``doc_id``.

    A null or empty text is encoded as just ``end_id``. Every row is treated as a document: null ids sort first, and
    rows with the same id are ordered by a hash of their text. Empty input produces an empty dataset.
    """
    require_integer("end_id", end_id, at_least=0)
    require_integer("shards", shards, at_least=1)
    spark = documents.sparkSession
    options = layout.options()
    get_encoder = broadcast_encoder(spark, tokenizer_file)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch, ids, offsets in get_encoder().encode(batches, end_id):
            offset_columns = {
                "shard_offset": tokens_written + offsets[:-1],
                "shard_end": tokens_written + offsets[1:],
            }
            id_lists = pa.ListArray.from_arrays(offsets, ids)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **offset_columns,
                    "n_tokens": np.diff(offsets),
                    "ids": id_lists,
                }
            )
            tokens_written += len(ids)

    sort_keys = ["doc_id", xxhash64("text")]
    texts = documents.select(col("doc_id").cast("long"), clean_text().alias("text"))
    encoded = (
        texts.repartitionByRange(shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_shard, _DOCUMENT_SCHEMA)
    )
    encoded.withColumn("shard", spark_partition_id().cast("long")).write.options(
        **options
    ).parquet(f"{path}/tokens")

    shard_sizes = (
        _read_token_table(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("shard_tokens"))
    )
    shard_ends = add_running_total(shard_sizes, "shard", "shard_tokens", "shard_start")
    shard_ends.withColumn(
        "shard_start", col("shard_start") - col("shard_tokens")
    ).write.parquet(f"{path}/shards")


def _read_token_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_DOCUMENT_SCHEMA}, shard bigint").parquet(
        f"{path}/tokens"
    )


def _read_shard_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _add_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    start = col("shard_start") + col("shard_offset")
    return lookup_join(tokens, shards, ["shard"]).select(
        "doc_id", start.alias("start"), "n_tokens", "ids"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for every document.

    Filters on ``doc_id`` are pushed down to skip row groups and pages. No token data is read unless ``ids`` is selected.
    """
    return _add_global_offsets(
        _read_token_table(spark, path), _read_shard_table(spark, path)
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the global token range ``[start, stop)`` as the ``doc_id``, ``start`` and ``ids`` of each document slice."""
    shard_start = col("shard_start")
    shard_stop = col("shard_start") + col("shard_tokens")
    shards = _read_shard_table(spark, path).filter(
        (shard_start < stop) & (shard_stop > start) & lit(start < stop)
    )
    shard_bounds = shards.agg(
        F.min("shard"), F.min(shard_start), F.max("shard"), F.max(shard_start)
    ).first()
    first_shard, first_start, last_shard, last_start = (
        value or 0 for value in shard_bounds
    )
    shard = col("shard")
    ends_after_start = (shard > first_shard) | (
        (shard == first_shard) & (col("shard_end") > start - first_start)
    )
    starts_before_stop = (shard < last_shard) | (
        (shard == last_shard) & (col("shard_offset") < stop - last_start)
    )
    slice_start = greatest("start", lit(start))
    slice_stop = least(col("start") + col("n_tokens"), lit(stop))
    sliced_ids = F.slice(
        "ids",
        (slice_start - col("start") + 1).cast("int"),
        (slice_stop - slice_start).cast("int"),
    )
    overlapping = _add_global_offsets(
        _read_token_table(spark, path).filter(ends_after_start & starts_before_stop),
        shards,
    )
    return overlapping.select(
        "doc_id", slice_start.alias("start"), sliced_ids.alias("ids")
    )
