"""Streaming jobs for point ingestion, grid cell counts and outlier detection."""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, shiftright, when
from pyspark.sql.streaming import DataStreamWriter

from outskirts.functions.clock import is_on_time
from outskirts.functions.geometry import CELL_COLUMNS, bucket, explode_buckets
from outskirts.operators.frames import (
    count_rows,
    cross_join_params,
    repeat_rows,
    union_by_name,
)
from outskirts.operators.grid import (
    CELL_SIZES_SCHEMA,
    assign_cells,
    cell_sizes,
    compute_outlier_bounds,
    find_suspect_probes,
)
from outskirts.operators.points import (
    bounding_box_aggs,
    parse_lines,
    filter_valid_points,
)
from outskirts.operators.skew import BROADCAST_ROWS, lookup_join, sample_for_skew
from outskirts.operators.stencils import PATCH_OF_CELL
from outskirts.operators.timed import (
    TimeWindow,
    count_spatiotemporal_neighbors,
    find_outlier_candidates,
)
from outskirts.plans.cleaning import split_valid_lines
from outskirts.sources.change_logs import (
    DEFAULT_BUCKETS,
    ChangeLog,
    collect_bucket_ids,
    hash_bucket_sql,
)
from outskirts.sources.runs import (
    BatchRunStore,
    find_latest_complete_run,
    get_next_run_path,
)
from outskirts.sources.scratch import materialize
from outskirts.streaming.feeds import (
    StreamingJob,
    TumblingWindowJob,
    StatefulAggregationJob,
)

# Side length, in radii, of the square areas used to prune sliding-window flags and history to those near a batch.
AREA_SIZE_IN_RADII = 8
# If a batch touches more areas than this, the areas are coarsened so that their list can still be broadcast.
MAX_AREAS = BROADCAST_ROWS


class PointIngestionJob(StatefulAggregationJob):
    """Append valid lines to ``points`` and invalid lines to ``quarantine``, and maintain per-file totals.

    Both tables are written by Spark's file sink, so ``spark.read.parquet`` sees each line exactly once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        counts_schema = "file_id bigint, n_points bigint, n_bad_lines bigint"
        bounds_schema = "min_x double, max_x double, min_y double, max_y double"
        self.totals = ChangeLog(
            spark, f"{folder}/files", f"{counts_schema}, {bounds_schema}", ["file_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_valid = col("fault").isNull()
        lines = parse_lines(stream_df).withColumns(
            {axis: when(is_valid, col(axis)) for axis in "xy"}
        )
        count_aggs = count_if(is_valid).alias("n_points"), count_if(~is_valid).alias(
            "n_bad_lines"
        )
        return lines.groupBy("file_id").agg(*count_aggs, *bounding_box_aggs())

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        paths = f"{self.folder}/points", f"{self.folder}/quarantine"
        return super().writers(stream_df) + [
            lines.writeStream.format("parquet").options(
                path=path, checkpointLocation=f"{path}_checkpoint"
            )
            for path, lines in zip(paths, split_valid_lines(stream_df))
        ]


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


class StreamingCellSizes(StatefulAggregationJob):
    """Count points per grid cell, deduplicating on ``key`` over the entire stream (no watermark)."""

    def __init__(self, spark: SparkSession, folder: str, key: str, radius: float):
        super().__init__(spark, folder)
        self.key, self.radius = key, radius
        self.totals = ChangeLog(
            spark, f"{folder}/cell_sizes", CELL_SIZES_SCHEMA, CELL_COLUMNS
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        point_cells = assign_cells(filter_valid_points(stream_df), self.radius).select(
            self.key, *CELL_COLUMNS
        )
        # Streaming deduplication has no map-side step: without this, all duplicates of a hot key would hit one task.
        locally_deduplicated = point_cells.mapInArrow(
            _deduplicate_within_batches, point_cells.schema
        )
        return count_rows(
            locally_deduplicated.dropDuplicates([self.key]), "cell_size", CELL_COLUMNS
        )


class DailyOutlierBounds(TumblingWindowJob):
    """Compute grid outlier bounds independently for each day of ``event_time``, excluding late rows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        radius: float,
        min_neighbors: int,
        allowed_delay: timedelta,
    ):
        super().__init__(spark, folder)
        self.radius = radius
        self.min_neighbors = min_neighbors
        self.allowed_delay = allowed_delay
        cells_schema = f"{CELL_SIZES_SCHEMA}, event_day date"
        self.partials = ChangeLog(
            spark,
            f"{folder}/partials",
            cells_schema,
            ["event_day", *CELL_COLUMNS],
            "unix_date(event_day)",
        )
        report_schema = "event_day date, n_points bigint, sure_outliers bigint, uncertain_points bigint"
        self.reports = ChangeLog(
            spark, f"{folder}/reports", report_schema, ["event_day"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        on_time_points = filter_valid_points(stream_df).filter(
            is_on_time(self.allowed_delay)
        )
        return on_time_points.select(
            "x", "y", col("event_time").cast("date").alias("event_day")
        )

    def count(self, batch_df: DataFrame) -> DataFrame:
        return cell_sizes(batch_df, self.radius, by=["event_day"])

    def report(self, partials: DataFrame) -> DataFrame:
        return compute_outlier_bounds(partials, self.min_neighbors, ["event_day"])


class SlidingWindowOutliers(StreamingJob):
    """Flag points with too few neighbors in the trailing window of length ``span`` ending at their ``event_time``.

    A late row can retract a flag, but no row can turn an earlier point into an outlier. Each batch therefore counts
    neighbors only for its own points and the flags they can affect. Flags and ``history`` are partitioned by day;
    a batch reads only the days it needs and prunes them to nearby areas before any shuffle.

    Each batch is sampled once into ``samples``, so that hotspots can be detected without scanning the history.
    """

    _DAY = "unix_date(date(event_time))"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        radius: float,
        min_neighbors: int,
        span: timedelta,
    ):
        super().__init__(spark, folder)
        self.key = key
        self.radius = radius
        self.min_neighbors = min_neighbors
        self.span = TimeWindow(span)
        point_columns = [key, "x", "y", "event_time"]
        schema = f"{key} bigint, x double, y double, event_time timestamp_ntz"
        self.history = BatchRunStore(spark, f"{folder}/history", schema, self._DAY)
        self.samples = BatchRunStore(spark, f"{folder}/samples", schema, self._DAY)
        self.flags = ChangeLog(
            spark,
            f"{folder}/flags",
            f"{schema}, copies bigint, neighbors bigint",
            point_columns,
            self._DAY,
        )
        self._is_outlier = f"neighbors < {min_neighbors}"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_valid_points(stream_df)
            .filter(col("event_time").isNotNull())
            .select(self.key, "x", "y", "event_time")
        )

    def near(
        self, log_df: DataFrame, points: DataFrame, day_offsets: range
    ) -> DataFrame:
        """Filter ``log_df`` to the areas within ``radius`` of each point, at ``day_offsets`` from that point's day."""
        area_size = AREA_SIZE_IN_RADII * self.radius
        join_keys = ["day", "area_x", "area_y"]
        areas = cross_join_params(points, step=day_offsets).withColumn(
            "day", expr(self._DAY) + col("step")
        )
        for axis in "xy":
            bounds = col(axis) - self.radius, col(axis) + self.radius
            areas = areas.withColumn(
                f"area_{axis}", explode_buckets(*bounds, area_size)
            )
        areas, shift = materialize(areas.select(join_keys).distinct()), 0
        while shift < 62 and areas.count() > MAX_AREAS:
            areas = materialize(
                areas.withColumns(
                    {column: shiftright(column, 2) for column in join_keys[1:]}
                ).distinct()
            )
            shift += 2
        pruned_log = log_df.filter(col("bucket").isin(collect_bucket_ids(areas, "day")))
        key_exprs = dict(
            zip(
                join_keys,
                [
                    expr(self._DAY),
                    *(shiftright(bucket(col(axis), area_size), shift) for axis in "xy"),
                ],
            )
        )
        return lookup_join(
            pruned_log.withColumns(key_exprs), areas, join_keys, "left_semi"
        ).select(pruned_log.columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_points = self.history.append(batch_df, batch_id)
        window_days = -(-self.span.before // timedelta(days=1))
        sample = self.samples.append(
            sample_for_skew(new_points).hint("rebalance", "bucket"), batch_id
        )
        # Only rows from the days within a stored flag's window can change it. An in-order stream has few of those.
        flag_window_days = {
            day - offset
            for day in self.flags.stored_buckets()
            for offset in range(window_days + 1)
        }
        points_in_window = new_points.filter(col("bucket").isin(flag_window_days))
        existing_flags = self.flags.latest(
            self.near(
                self.flags.rows(before=batch_id),
                points_in_window,
                range(window_days + 1),
            )
        )
        new_candidates = find_outlier_candidates(
            new_points.drop("bucket"),
            self.radius,
            self.min_neighbors,
            self.span,
            sample,
        )
        all_candidates = union_by_name(
            existing_flags.filter(self._is_outlier), new_candidates
        )
        probes = materialize(
            all_candidates.groupBy(batch_df.columns).agg(
                F.max("neighbors").alias("flagged_with")
            )
        )
        # Prune both tables to the same areas. A filter on ``sampled`` then scans only one side of the union.
        tagged_logs = (
            log.rows().withColumn("sampled", lit(log is self.samples))
            for log in (self.history, self.samples)
        )
        nearby_rows = self.near(
            union_by_name(*tagged_logs), probes, range(-window_days, 1)
        )
        nearby_points = nearby_rows.filter("NOT sampled")
        nearby_sample = nearby_rows.filter("sampled")
        neighbor_counts = count_spatiotemporal_neighbors(
            probes, nearby_points, self.key, self.radius, self.span, nearby_sample
        )
        changes = neighbor_counts.filter(
            f"coalesce(neighbors != flagged_with, {self._is_outlier})"
        )
        self.flags.append(changes.drop("flagged_with"), batch_id)

    def result(self) -> DataFrame:
        return repeat_rows(
            self.flags.latest().filter(self._is_outlier), "copies"
        ).select(self.key, "neighbors")


class ProbeAlerts(StreamingJob):
    """Emit an ``alert`` for each incoming probe that the stored reference grid cannot rule out as an outlier.

    The grid is hash-partitioned by square patch into ``buckets``, and a batch reads only those near its probes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        radius: float,
        min_neighbors: int,
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, folder)
        self.radius = radius
        self.min_neighbors = min_neighbors
        self._grids = f"{folder}/grid_in_{buckets}_buckets"
        self._bucket = hash_bucket_sql(buckets, *PATCH_OF_CELL)
        schema = "probe_id bigint, cell_i bigint, cell_j bigint, n3 bigint, n7 bigint, alert string"
        self.alerts = ChangeLog(spark, f"{folder}/alerts", schema, ["probe_id"])

    def learn(self, reference_points: DataFrame) -> None:
        """Write the cell sizes of the reference points, unless a completed run already exists."""
        if not find_latest_complete_run(self.spark, self._grids, "cells"):
            cells = cell_sizes(reference_points, self.radius).withColumn(
                "bucket", expr(self._bucket)
            )
            writer = cells.hint("rebalance", "bucket").write.partitionBy("bucket")
            writer.parquet(f"{get_next_run_path(self.spark, self._grids)}/cells")

    def grid(self) -> DataFrame:
        """Read the stored cell sizes, including the ``bucket`` partition column."""
        if not (run_path := find_latest_complete_run(self.spark, self._grids, "cells")):
            raise RuntimeError(
                "no stored grid: call learn() with the known points first"
            )
        return self.spark.read.schema(f"{CELL_SIZES_SCHEMA}, bucket bigint").parquet(
            f"{run_path}/cells"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Fail fast, before the stream starts, if no grid has been stored.
        self.grid()
        return filter_valid_points(stream_df).select("probe_id", "x", "y")

    def grid_near(self, probes: DataFrame) -> DataFrame:
        """Read only the grid buckets that contain a corner of any probe's 7x7 cell neighborhood."""
        corner_offsets = cross_join_params(
            assign_cells(probes, self.radius), step_i=(-3, 3), step_j=(-3, 3)
        )
        corner_cells = corner_offsets.selectExpr(
            "cell_i + step_i AS cell_i", "cell_j + step_j AS cell_j"
        )
        return (
            self.grid()
            .filter(col("bucket").isin(collect_bucket_ids(corner_cells, self._bucket)))
            .drop("bucket")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        suspect_probes = find_suspect_probes(
            batch_df, self.grid_near(batch_df), self.radius, self.min_neighbors
        )
        self.alerts.append(
            suspect_probes.drop("x", "y").withColumnRenamed("cell_class", "alert"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.latest()
