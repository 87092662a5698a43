"""Process a queue of grid run requests. Requests that cannot be run are recorded with an error status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    when,
)

from outskirts.functions.parsing import parse_decimal, parse_short_integer
from outskirts.operators.frames import estimate_expansion_partitions, split_by_range
from outskirts.operators.grid import compute_bounds_by_threshold, cell_sizes
from outskirts.operators.skew import lookup_join
from outskirts.plans.outlier_reports import load_point_files
from outskirts.sources.scratch import materialize
from outskirts.sources.tables import read_parquet_or_empty

DEFAULT_RADIUS = "1"
DEFAULT_MIN_NEIGHBORS = "3"
RADIUS_RANGE = (1e-6, 1e6)
RESULT_SCHEMA = "request_id bigint, status string, n_points bigint, sure_outliers bigint, uncertain_points bigint"


def _partition_into_strips(points: DataFrame) -> DataFrame:
    """Range-partition stored points by file and ``x`` so that each task aggregates few cells per radius.

    The row ID spreads points with identical coordinates across partitions. A retried scan produces the same IDs.
    """
    with_row_id = points.withColumn("row", monotonically_increasing_id())
    return with_row_id.repartitionByRange(
        estimate_expansion_partitions(points), "file_id", "x", "row"
    ).drop("row")


def process_requests(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one result per ``request_id`` with the first matching ``status``.

    Statuses in order of precedence are 'bad_arguments', 'no_file', 'bad_file' and 'ok'; only 'ok' rows have counts.
    Each file is parsed once and gridded once per distinct radius, regardless of how many requests reference it.
    """
    radius = parse_decimal(coalesce("arg_d", lit(DEFAULT_RADIUS)))
    parsed_requests = materialize(
        requests.select(
            "request_id",
            "file_id",
            when(radius.between(*RADIUS_RANGE), radius).alias("d"),
            parse_short_integer(coalesce("arg_m", lit(DEFAULT_MIN_NEIGHBORS))).alias(
                "m"
            ),
        ).distinct()
    )
    run_params = materialize(parsed_requests.drop("request_id").dropna().distinct())
    requested_lines = lookup_join(
        lines, run_params.select("file_id").distinct(), ["file_id"], "left_semi"
    )
    points, files = load_point_files(requested_lines.select("file_id", "raw_line"))

    valid_runs = lookup_join(
        run_params, files.filter(col("bad_lines") == 0), ["file_id"], "left_semi"
    )
    grid_keys = ["file_id", "d"]
    points_by_radius = lookup_join(
        _partition_into_strips(points),
        valid_runs.select(grid_keys).distinct(),
        ["file_id"],
    )
    cells = cell_sizes(points_by_radius, col("d"), by=grid_keys)
    bounds = materialize(compute_bounds_by_threshold(cells, valid_runs, grid_keys))

    status = (
        when(col("d").isNull() | col("m").isNull(), "bad_arguments")
        .when(col("bad_lines").isNull(), "no_file")
        .when(col("bad_lines") > 0, "bad_file")
        .otherwise("ok")
    )
    return lookup_join(
        lookup_join(parsed_requests, files, ["file_id"], "left"),
        bounds,
        [*grid_keys, "m"],
        "left",
    ).select(
        "request_id",
        status.alias("status"),
        when(status == "ok", col("n_points")).alias("n_points"),
        "sure_outliers",
        "uncertain_points",
    )


def process_request_queue(
    requests: DataFrame, lines: DataFrame, folder: str, max_commits: int = 2
) -> DataFrame:
    """Process the requests missing from the result table in ``folder``, and return the updated table.

    Results are appended in up to ``max_commits`` batches, each reading only the lines for its range of file IDs.
    Safe to rerun after a failure or when new requests arrive, as requests with a stored result are skipped.
    """
    spark = requests.sparkSession
    path = f"{folder}/results"
    pending = materialize(
        requests.distinct().join(
            read_parquet_or_empty(spark, path, RESULT_SCHEMA), "request_id", "anti"
        )
    )
    for batch in split_by_range(
        pending.withColumn("turn", coalesce("file_id", lit(0))), "turn", max_commits
    ):
        n_requests, min_file_id, max_file_id = batch.agg(
            count("*"), F.min("file_id"), F.max("file_id")
        ).first()
        if n_requests:
            results = process_requests(
                batch, lines.filter(col("file_id").between(min_file_id, max_file_id))
            )
            results.write.mode("append").parquet(path)
    return read_parquet_or_empty(spark, path, RESULT_SCHEMA)
