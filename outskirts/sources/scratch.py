"""Intermediate results kept on shared cluster storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from outskirts.session import is_local_mode
from outskirts.sources.filesystem import resolve_hadoop_path

_created_scratch_dirs: ContextVar[list[str] | None] = ContextVar(
    "folders_made", default=None
)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback for local sessions with no checkpoint directory. It is deleted when Python exits."""
    return tempfile.TemporaryDirectory(prefix="outskirts-", ignore_cleanup_errors=True)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{_get_local_temp_dir().name}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``."""
    path = (
        f"{_get_scratch_root(spark).rstrip('/')}/outskirts-{label}-{uuid.uuid4().hex}"
    )
    if (created_dirs := _created_scratch_dirs.get()) is not None:
        created_dirs.append(path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to scratch Parquet and read it back.

    This truncates lineage and keeps generated IDs stable. Unlike a checkpoint, it also allows downstream
    column pruning and gives the optimizer accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created inside the block. Save or collect results before then."""
    created_dirs: list[str] = []
    token = _created_scratch_dirs.set(created_dirs)
    try:
        yield
    finally:
        _created_scratch_dirs.reset(token)
        for path in created_dirs:
            filesystem, hadoop_path = resolve_hadoop_path(spark, path)
            filesystem.delete(hadoop_path, True)
