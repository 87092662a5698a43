"""Text file jobs, run against tables that are first exported to text files."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from outskirts.operators.points import validate_files
from outskirts.plans import cleaning, outlier_reports
from outskirts.plans.corpus_report import report_on_documents
from outskirts.plans.report_text import corpus_report_text, outlier_report_text
from outskirts.plans.run_queue import process_request_queue
from outskirts.queries.inputs import (
    PICKUP_MIN_NEIGHBORS,
    PICKUP_RADIUS,
    TOP_N_SMALL,
    load_survey_points,
)
from outskirts.sources.scratch import materialize, new_scratch_path
from outskirts.sources.tables import read_table
from outskirts.sources.text_files import (
    read_documents,
    write_documents,
    write_point_lines,
)

EXPORT_FILES = 8
MIN_PARTITIONS = 8


def _num_partitions(spark: SparkSession) -> int:
    return max(MIN_PARTITIONS, spark.sparkContext.defaultParallelism)


def _write_point_files(spark: SparkSession, data_dir: str) -> str:
    output_dir = new_scratch_path(spark, "point-files")
    write_point_lines(read_table(spark, data_dir, "point_lines"), output_dir)
    return output_dir


def _write_document_files(spark: SparkSession, data_dir: str, table: str) -> str:
    output_dir = new_scratch_path(spark, "document-files")
    write_documents(read_table(spark, data_dir, table), output_dir)
    return output_dir


def _publish_report(
    report: DataFrame, formatter: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    report, output_dir = materialize(report), new_scratch_path(
        report.sparkSession, "report"
    )
    formatter(report).write.text(output_dir)
    logging.getLogger(__name__).info("the report's text is in %s", output_dir)
    return report


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each point file's point count, exact outliers (skipped for large files) and grid summary."""
    report = outlier_reports.full_report(
        spark,
        _write_point_files(spark, data_dir),
        PICKUP_RADIUS,
        PICKUP_MIN_NEIGHBORS,
        TOP_N_SMALL,
        _num_partitions(spark),
    )
    return _publish_report(report, outlier_report_text)


def approx_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the grid-only report for each point file, using the job's default parameters."""
    report = outlier_reports.grid_report(
        spark, TOP_N_SMALL, _write_point_files(spark, data_dir)
    )
    return _publish_report(report, outlier_report_text)


def exact_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exact-only report for each point file, regardless of size, using the job's default parameters."""
    return _publish_report(
        outlier_reports.exact_report(spark, _write_point_files(spark, data_dir)),
        outlier_report_text,
    )


def corpus_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of documents (one per line) and the count and mean length of distinct words."""
    report = report_on_documents(
        spark,
        _num_partitions(spark),
        _write_document_files(spark, data_dir, "corpus_lines"),
    )
    return _publish_report(report, corpus_report_text)


def outlier_run_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the queued grid run requests and return the result or failure reason for each."""
    requests, lines = (
        read_table(spark, data_dir, name) for name in ("run_requests", "point_lines")
    )
    return process_request_queue(requests, lines, new_scratch_path(spark, "run-queue"))


def point_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines into a typed point table and quarantine invalid lines."""
    return cleaning.ingest_point_lines(
        read_table(spark, data_dir, "point_lines"), new_scratch_path(spark, "ingest")
    )


def point_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each point file, reporting error counts by type and the first invalid line."""
    return validate_files(read_table(spark, data_dir, "point_lines"))


def point_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the survey points to eight point files and read them back without loss of precision."""
    return cleaning.export_points(
        load_survey_points(spark, data_dir),
        new_scratch_path(spark, "export"),
        EXPORT_FILES,
    )


def document_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``documents`` to text files and read it back as one document per line, including blank lines."""
    return read_documents(
        spark, _write_document_files(spark, data_dir, "documents")
    ).select("text")
