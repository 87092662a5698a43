"""Helpers for running NumPy code over a text column: size-bounded batching and per-worker caching."""

import pickle
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

# Intermediate arrays are tens of times larger than the text, so cap batches regardless of Spark's batch size.
BATCH_BYTES = 1 << 20

Built = TypeVar("Built")


def clean_text(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and the offsets that delimit them."""
    _, offsets_buffer, data = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, texts.offset + len(texts) + 1
    )[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offsets of consecutive segments with these lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the offsets of consecutive segments."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct integers in ascending order. Sorting is several times faster here than NumPy's hash table."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def iter_batch_slices(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows with about ``batch_bytes`` bytes of text each. A text is never split."""
    _, offsets = utf8_bytes(texts)
    split_points = np.flatnonzero(np.diff(offsets[:-1] // batch_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: pa.DataType,
    column: str,
    *extra_columns: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to small batches of a text column and any extra columns, one result per text."""

    def apply_in_batches(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(array[rows] for array in arrays))
                for rows in iter_batch_slices(arrays[0])
            ]
        )

    return arrow_udf(apply_in_batches, from_arrow_type(return_type))(
        clean_text(column), *extra_columns
    )


def iter_text_batches(
    batches: Iterator[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``mapInArrow`` input into smaller batches based on the size of the ``text`` column."""
    for batch in batches:
        yield from (
            batch[rows] for rows in iter_batch_slices(batch["text"], batch_bytes)
        )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter for use in tasks that evaluates ``factory(*args)`` once per Python worker and caches it.

    The arguments are broadcast, so their size must be bounded.
    """
    # A plain broadcast would pickle the arguments' classes by reference, and executors may not have them installed.
    broadcast = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(partial(factory, *args))}
    )

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create
