"""Command-line interface for the report jobs. See ``python -m outskirts --help``."""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql.functions import col

from outskirts.functions.geometry import CELL_RULES
from outskirts.operators.words import STRATEGIES
from outskirts.plans.corpus_report import report_on_documents
from outskirts.plans.outlier_reports import (
    EXACT_LIMIT,
    exact_report,
    full_report,
    grid_report,
)
from outskirts.plans.report_text import corpus_report_text, outlier_report_text
from outskirts.session import get_session
from outskirts.sources.scratch import materialize, scratch_scope
from outskirts.validation import require_integer, require_radius


def _validated_type(convert: Callable, validate: Callable) -> Callable:
    def parse(text: str):
        try:
            validate(value := convert(text))
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from error
        return value

    return parse


def _count(name: str, at_least: int) -> Callable:
    return _validated_type(int, partial(require_integer, name, at_least=at_least))


ARGUMENTS = {
    "path": {"help": "a file or a folder of files"},
    "radius": {
        "metavar": "D",
        "type": _validated_type(float, require_radius),
        "help": "closer points are neighbors",
    },
    "min_neighbors": {
        "metavar": "M",
        "type": int,
        "help": "a point with fewer neighbors is an outlier",
    },
    "limit": {
        "metavar": "K",
        "type": _count("the list length", 0),
        "help": "how many outliers and cells to list",
    },
    "partitions": {
        "metavar": "L",
        "type": _count("the partition count", 1),
        "help": "partitions to use at least",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Omitted arguments fall back to the job's defaults."""
    parser = argparse.ArgumentParser(
        prog="outskirts", description="Outlier and word count reports on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_job(
        name: str, summary: str, required: Sequence[str], optional: Sequence[str] = ()
    ):
        command = subparsers.add_parser(name, help=summary, description=summary)
        for argument in required:
            command.add_argument(argument, **ARGUMENTS[argument])
        for argument in optional:
            command.add_argument(argument, nargs="?", **ARGUMENTS[argument])
        command.add_argument(
            "--output",
            help="write the report into this new folder instead of printing it",
        )
        return command

    full = add_job(
        "report",
        "exact outliers and grid bounds",
        ["path", "radius", "min_neighbors", "limit", "partitions"],
    )
    full.add_argument(
        "--exact-limit",
        type=int,
        help=f"no exact part from this many points on (default {EXACT_LIMIT})",
    )
    full.set_defaults(job=full_report, text=outlier_report_text)

    grid = add_job(
        "grid",
        "grid bounds only (D=1, M=3)",
        ["limit", "path"],
        ["radius", "min_neighbors"],
    )
    grid.add_argument(
        "--rule",
        choices=CELL_RULES,
        help="how negative coordinates get their cell (default truncate)",
    )
    grid.set_defaults(job=grid_report, text=outlier_report_text)

    exact = add_job(
        "exact",
        "exact outliers only (D=0.02, M=10, K=5)",
        ["path"],
        ["radius", "min_neighbors", "limit"],
    )
    exact.set_defaults(job=exact_report, text=outlier_report_text)

    words = add_job(
        "words", "documents, distinct words and word length", ["partitions", "path"]
    )
    words.add_argument(
        "--strategy", choices=STRATEGIES, help="how counts are summed (default direct)"
    )
    words.set_defaults(job=report_on_documents, text=corpus_report_text)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit status is 1 if a file had malformed lines, and 2 for bad arguments or a missing path."""
    parser = build_parser()
    arguments = {
        name: value
        for name, value in vars(parser.parse_args(argv)).items()
        if value is not None
    }
    job = arguments.pop("job")
    format_report = arguments.pop("text")
    output = arguments.pop("output", None)
    spark = get_session()
    with scratch_scope(spark):
        try:
            report = materialize(job(spark, **arguments))
        except FileNotFoundError as error:
            parser.error(str(error))
        if output:
            format_report(report).write.text(output)
        else:
            for line in format_report(report).toLocalIterator():
                print(line.text)
        return int(
            "metric" in report.columns
            and not report.filter(col("metric") == "bad_lines").isEmpty()
        )
