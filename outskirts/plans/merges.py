"""Tables updated incrementally from numbered batches. Merging a batch is idempotent.

A merge appends only deltas, which are aggregated on read. When reads become slow, ``compact_into`` creates a new
store with a snapshot of all batches so far. Later batches go to the new store, and the old folder can be retired.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from outskirts.functions.geometry import CELL_COLUMNS
from outskirts.operators.edits import is_valid_edit, get_latest_edits
from outskirts.operators.frames import sum_by_key
from outskirts.operators.grid import CELL_SIZES_SCHEMA, assign_cells, cell_sizes
from outskirts.operators.skew import lookup_join
from outskirts.operators.words import word_counts
from outskirts.sources.change_logs import (
    DEFAULT_BUCKETS,
    COMPACTED_BATCH_ID,
    ChangeLog,
    collect_bucket_ids,
    hash_bucket_sql,
)
from outskirts.sources.tables import SCHEMAS
from outskirts.validation import require_integer

INITIAL_BATCH = 0


class WordCountStore:
    """Word counts updated incrementally from new documents, without rereading earlier ones."""

    def __init__(self, spark: SparkSession, folder: str):
        self.log = ChangeLog(
            spark, f"{folder}/word_counts", "word string, n bigint", ["word"]
        )

    def merge(self, documents: DataFrame, batch: int) -> None:
        """Add a batch of documents. Batch IDs start at 0, and batches may arrive in any order."""
        require_integer("batch", batch, at_least=0)
        self.log.append(word_counts(documents), batch)

    def counts(self, before: int | None = None) -> DataFrame:
        """Return the count ``n`` of each ``word``, optionally using only batches earlier than ``before``."""
        return self.log.totals(self.log.rows(before))

    def compact_into(self, folder: str) -> "WordCountStore":
        store = WordCountStore(self.log.spark, folder)
        store.log.append(self.counts(), COMPACTED_BATCH_ID)
        return store


def _latest_row(condition: Column | None = None) -> Column:
    """Aggregate a point's rows to its latest version. The initial row has null edit fields, so any edit replaces it."""
    version = struct("edited_at", "edit_id", "x", "y")
    return F.max(version if condition is None else when(condition, version))


class PointStore:
    """A point table updated from a change feed whose edits may be late, out of order or duplicated.

    Each row records the edit that produced it, and deletes are stored as tombstones with null coordinates, so a
    late-arriving older edit has no effect. Invalid edits go to ``quarantine``. ``buckets`` is fixed for a folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
    ):
        schema = "point_id bigint, x double, y double, edited_at timestamp_ntz, edit_id bigint, is_original boolean"
        self.buckets = buckets
        bucket_expr = hash_bucket_sql(buckets, "point_id")
        self.log = ChangeLog(
            spark,
            f"{folder}/points",
            f"{schema}, buckets int",
            ["point_id"],
            bucket_expr,
        )
        self.quarantine = ChangeLog(
            spark, f"{folder}/quarantine", SCHEMAS["survey_edits"], ["edit_id"]
        )
        if (
            stored := self.log.rows().select("buckets").first()
        ) and stored.buckets != buckets:
            raise ValueError(
                f"{folder} was not written with {buckets} buckets, but with {stored.buckets}"
            )

    def _append(self, df: DataFrame, batch: int) -> None:
        self.log.append(df.withColumn("buckets", lit(self.buckets)), batch)

    def start(self, points: DataFrame) -> None:
        """Write the initial snapshot of the points."""
        self._append(
            points.select("point_id", "x", "y", lit(True).alias("is_original")),
            INITIAL_BATCH,
        )

    def merge(self, edits: DataFrame, batch: int) -> None:
        """Apply a batch of edits without reading the stored points. Batch IDs start at 1."""
        require_integer("batch", batch, at_least=INITIAL_BATCH + 1)
        self.quarantine.append(edits.filter(~is_valid_edit()).distinct(), batch)
        self._append(get_latest_edits(edits), batch)

    def _current(self) -> DataFrame:
        agg_exprs = _latest_row().alias("newest"), bool_or("is_original").alias(
            "is_original"
        )
        return (
            self.log.rows()
            .groupBy("point_id")
            .agg(*agg_exprs)
            .select("point_id", "newest.*", "is_original")
        )

    def points(self) -> DataFrame:
        """Return the current points with their ``origin``: 'kept', 'moved' or 'added'."""
        origin = (
            when(col("edit_id").isNull(), "kept")
            .when(col("is_original"), "moved")
            .otherwise("added")
        )
        return (
            self._current()
            .filter(col("x").isNotNull())
            .select("point_id", "x", "y", origin.alias("origin"))
        )

    def positions_changed(self, batch: int) -> DataFrame:
        """Return the positions that a merged batch removed (``change`` = -1) and added (``change`` = 1).

        Only the buckets containing the batch's points are scanned, and only those points' rows are aggregated.
        """
        batch_rows = self.log.rows().filter(col("batch") == batch)
        history = self.log.rows(batch + 1, collect_bucket_ids(batch_rows))
        versions = lookup_join(
            history, batch_rows.select("point_id"), ["point_id"], "left_semi"
        ).groupBy("point_id")
        changes = versions.agg(
            _latest_row(col("batch") < batch).alias("old"), _latest_row().alias("new")
        )
        return changes.selectExpr(
            "stack(2, old.x, old.y, -1, new.x, new.y, 1) AS (x, y, change)"
        ).filter("x IS NOT NULL")

    def compact_into(self, folder: str, buckets: int = DEFAULT_BUCKETS) -> "PointStore":
        store = PointStore(self.log.spark, folder, buckets)
        store.quarantine.append(self.quarantine.latest(), COMPACTED_BATCH_ID)
        store._append(self._current(), COMPACTED_BATCH_ID)
        return store


class CellSizeStore:
    """Per-cell point counts of a ``PointStore``, updated incrementally from each batch's position changes."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        radius: float,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.radius = radius
        self.point_store = PointStore(spark, folder, buckets)
        self.log = ChangeLog(
            spark, f"{folder}/cell_sizes", CELL_SIZES_SCHEMA, CELL_COLUMNS
        )

    def start(self, points: DataFrame) -> None:
        """Write the initial snapshot of the points and their cell sizes."""
        self.point_store.start(points)
        self.log.append(cell_sizes(points, self.radius), INITIAL_BATCH)

    def merge(self, edits: DataFrame, batch: int) -> None:
        """Apply a batch of edits. If the job fails between the two table writes, retrying the batch completes it.

        A batch's deltas depend on earlier batches, so a new batch must have the highest ID so far.
        """
        next_batch = (
            self.point_store.log.rows()
            .filter(col("batch") >= batch)
            .agg(F.min("batch"))
            .first()[0]
        )
        if (
            next_batch not in (None, batch)
            and not edits.filter(is_valid_edit()).isEmpty()
        ):
            raise ValueError(
                f"batch {batch} cannot be applied after batch {next_batch}"
            )
        self.point_store.merge(edits, batch)
        changes = assign_cells(self.point_store.positions_changed(batch), self.radius)
        deltas = sum_by_key(
            changes.select(*CELL_COLUMNS, col("change").alias("cell_size")),
            by=CELL_COLUMNS,
        )
        self.log.append(deltas.filter("cell_size != 0"), batch)

    def sizes(self, before: int | None = None) -> DataFrame:
        """Return the sizes of non-empty cells, optionally using only batches earlier than ``before``."""
        return self.log.totals(self.log.rows(before)).filter("cell_size > 0")

    def compact_into(
        self, folder: str, buckets: int = DEFAULT_BUCKETS
    ) -> "CellSizeStore":
        self.point_store.compact_into(folder, buckets)
        store = CellSizeStore(self.log.spark, folder, self.radius, buckets)
        store.log.append(self.sizes(), COMPACTED_BATCH_ID)
        return store
