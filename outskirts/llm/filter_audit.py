"""Audit filter interactions: removals, redundant failures and labelled documents lost, for every filter order.

The texts are scanned once, and the ids that fail each filter are materialized. Everything else is left-anti and
left-semi joins on tables of unique ids, so large sources or duplicate groups cannot cause skew. The documents that pass
a prefix of an order depend only on the set of filters in that prefix, so five filters need 32 result sets rather than
600. A prefix is encoded as a bitmask with one bit per filter.
"""

from collections.abc import Mapping, Sequence, Sized
from itertools import accumulate, permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    get,
    lit,
    monotonically_increasing_id,
    when,
)

from outskirts.llm.filters import Filter
from outskirts.operators.frames import (
    sum_by_key,
    count_rows,
    cross_join_params,
    union_by_name,
)
from outskirts.operators.skew import salted_join
from outskirts.sources.runs import find_latest_complete_run, get_next_run_path
from outskirts.sources.scratch import materialize
from outskirts.sources.tables import publish

# The permutation table is broadcast, and has 35,280 rows at this limit.
MAX_FILTERS = 7
_ID_COLUMNS = ["row", "doc_id", "part"]
_STEP_KEYS = ["part", "prefix", "bit"]
_COUNT_COLUMNS = ["kept", "removed", "redundant", "unique_fails"]
_RESERVED_COLUMNS = {
    *_STEP_KEYS,
    *_COUNT_COLUMNS,
    "filter_order",
    "step",
    "filter",
    "shapley",
}


def _build_permutation_table(names: Sequence[str]) -> pa.Table:
    """Build one row per step of each filter order, with the filter's ``bit`` and the preceding ``prefix`` bitmask."""
    steps = []
    for order in permutations(names):
        bits = [1 << names.index(name) for name in order]
        for step, (name, bit, prefix) in enumerate(
            zip(order, bits, accumulate(bits, initial=0)), start=1
        ):
            steps.append(
                {
                    "filter_order": order,
                    "step": step,
                    "filter": name,
                    "bit": bit,
                    "prefix": prefix,
                }
            )
    return pa.Table.from_pylist(steps)


def _validate_filter_count(filters: Sized) -> None:
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"the audit takes 1 to {MAX_FILTERS} filters, got {len(filters)}"
        )


def _listed(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``doc_id`` appears in ``ids``."""
    return salted_join(
        df, ids.select("doc_id").distinct(), ["doc_id"], "left_semi", salt="row"
    )


class FilterAudit:
    """Holds the materialized ``failing`` ids of each named filter, for documents grouped by ``part``.

    Each input row counts as a separate document, even if it is a duplicate or has a null ``doc_id``, so the tables use
    the surrogate key ``row``. A null ``part`` forms its own group. Create instances with ``of`` or ``load``.
    """

    def __init__(self, documents: DataFrame, failing: Mapping[str, DataFrame]):
        _validate_filter_count(failing)
        self.documents = documents
        self.failing = dict(failing)
        self.bits = {name: 1 << i for i, name in enumerate(failing)}

    @classmethod
    def of(
        cls, documents: DataFrame, filters: Mapping[str, Filter], part: Column
    ) -> "FilterAudit":
        """Apply the filters in one scan, reading only ``doc_id`` and the columns used by ``filters`` and ``part``."""
        _validate_filter_count(filters)
        id_cols = [
            monotonically_increasing_id().alias("row"),
            "doc_id",
            part.alias("part"),
        ]
        evidence_cols = [
            doc_filter.evidence.alias(f"evidence_{i}")
            for i, doc_filter in enumerate(filters.values())
        ]
        evidence_df = materialize(documents.select(*id_cols, *evidence_cols))
        failing = {}
        for i, (name, doc_filter) in enumerate(filters.items()):
            failed_df = doc_filter.failing(
                evidence_df.selectExpr(*_ID_COLUMNS, f"evidence_{i} AS evidence")
            )
            failing[name] = materialize(failed_df.select(_ID_COLUMNS))
        return cls(evidence_df.select(_ID_COLUMNS), failing)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FilterAudit":
        """Load the latest complete audit saved in ``folder``."""
        if not (run_path := find_latest_complete_run(spark, folder, "filters")):
            raise FileNotFoundError(f"no audit was saved in {folder}")
        filters = sorted(spark.read.parquet(f"{run_path}/filters").collect())
        failing = {
            name: spark.read.parquet(f"{run_path}/failing_{bit}")
            for bit, name in filters
        }
        return cls(spark.read.parquet(f"{run_path}/documents"), failing)

    def save(self, folder: str) -> None:
        """Write the id tables so new labels or filters need no rescan of the texts. Supersedes any earlier save."""
        spark = self.documents.sparkSession
        run_path = get_next_run_path(spark, folder)
        publish(self.documents, run_path, "documents")
        for name, bit in self.bits.items():
            publish(self.failing[name], run_path, f"failing_{bit}")
        filters_table = pa.table(
            {"bit": list(self.bits.values()), "filter": list(self.bits)}
        )
        publish(spark.createDataFrame(filters_table), run_path, "filters")

    def with_filter(self, name: str, ids: DataFrame) -> "FilterAudit":
        """Return a new audit that adds or replaces filter ``name``, failing documents whose ``doc_id`` is in ``ids``.

        Use this to import results from corpus-wide jobs, such as toxicity or near-duplicate detection.
        Duplicate, null and unknown ids have no effect.
        """
        failed_df = materialize(_listed(self.documents, ids).select(_ID_COLUMNS))
        return FilterAudit(self.documents, self.failing | {name: failed_df})

    def survivors(self, *names: str) -> DataFrame:
        """Return the documents that pass all of the named filters."""
        passed_df = self.documents
        for name in names:
            passed_df = passed_df.join(self.failing[name], "row", "left_anti")
        return passed_df

    def _prefix_survivors(self, documents: DataFrame) -> DataFrame:
        """Return one row per document and ``prefix`` that it passes. Each filter doubles the number of prefixes."""
        survivors_df = materialize(
            documents.select("row", "part", lit(0).alias("prefix"))
        )
        for name, bit in self.bits.items():
            passed_df = survivors_df.join(self.failing[name], "row", "left_anti")
            survivors_df = survivors_df.unionByName(
                materialize(passed_df.withColumn("prefix", col("prefix") + bit))
            )
        return survivors_df

    def _after_each_prefix(self, df: DataFrame) -> DataFrame:
        """Replicate each row for every ``prefix`` that does not already include its filter."""
        return cross_join_params(df, prefix=range(1 << len(self.bits))).filter(
            "prefix & bit = 0"
        )

    def _step_counts(self, losses: Mapping[str, DataFrame]) -> DataFrame:
        """Compute the counts for each combination of part, prefix and next filter."""
        failures_df = union_by_name(
            *(
                self.failing[name].withColumn("bit", lit(bit))
                for name, bit in self.bits.items()
            )
        )
        survivors_df = self._prefix_survivors(
            self.documents.join(failures_df, "row", "left_semi")
        )

        def count_failures(df: DataFrame, how: str, name: str) -> DataFrame:
            return count_rows(
                self._after_each_prefix(df).join(survivors_df, ["row", "prefix"], how),
                name,
                _STEP_KEYS,
            )

        # Documents with no failures pass every prefix, so count them once. This also ensures every step has a row.
        clean_counts = count_rows(
            self.documents.join(failures_df, "row", "left_anti"), "kept", ["part"]
        )
        parts_df = union_by_name(clean_counts, self.documents.select("part").distinct())
        kept_counts = cross_join_params(
            count_rows(survivors_df, "kept", ["part", "prefix"]), bit=self.bits.values()
        )
        return sum_by_key(
            self._after_each_prefix(
                cross_join_params(parts_df, bit=self.bits.values())
            ),
            kept_counts.filter("prefix & bit != 0").withColumn(
                "prefix", col("prefix") - col("bit")
            ),
            count_failures(failures_df, "left_semi", "removed"),
            count_failures(failures_df, "left_anti", "redundant"),
            *(
                count_failures(_listed(failures_df, ids), "left_semi", name)
                for name, ids in losses.items()
            ),
            by=_STEP_KEYS,
        )

    def report(self, losses: Mapping[str, DataFrame] | None = None) -> DataFrame:
        """Return one row per ``part``, ``filter_order`` and ``step``, with its ``filter``, including zero counts.

        Each row counts the documents ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter but
        removed earlier) and ``unique_fails`` (failing only that filter). ``shapley`` is the filter's removals summed
        over all orders; divide it by the number of orders to get the filter's Shapley value.

        ``losses`` maps extra column names to id tables. Each column counts the removed documents whose ``doc_id`` is in
        its table. Duplicate ids in a table count once, and null ids never match.
        """
        losses, n = losses or {}, len(self.bits)
        if conflicts := _RESERVED_COLUMNS & {name.lower() for name in losses}:
            raise ValueError(f"a loss cannot be named {sorted(conflicts)}")
        prefix = col("prefix")
        removed = col("removed")
        filter_window = Window.partitionBy("part", "bit")
        n_orders = get(
            lit([factorial(k) * factorial(n - 1 - k) for k in range(n)]),
            bit_count(prefix),
        )
        filter_metrics = {
            "unique_fails": F.max(when(bit_count(prefix) == n - 1, removed)).over(
                filter_window
            ),
            "shapley": F.sum(n_orders * removed).over(filter_window),
        }
        orders_df = broadcast(
            self.documents.sparkSession.createDataFrame(
                _build_permutation_table(list(self.bits))
            )
        )
        steps_df = (
            self._step_counts(losses)
            .withColumns(filter_metrics)
            .join(orders_df, ["prefix", "bit"])
        )
        return steps_df.select(
            "part",
            "filter_order",
            col("step").cast("int"),
            *_COUNT_COLUMNS,
            *losses,
            "shapley",
            "filter",
        )
