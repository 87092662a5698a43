"""Test the filter audit against reference SQL and a brute-force simulation of every filter order."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col, expr, length, lit

from outskirts.llm import filter_audit, queries, queries_sql
from outskirts.llm.filter_audit import FilterAudit
from outskirts.llm.filters import common_filters, duplicate_filter, predicate_filter
from outskirts.sources.scratch import scratch_scope
from outskirts.sources.tables import publish
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    run_corpus_sql,
    write_corpus,
)
from tests.support import assert_tables_equal, collect_by_key, make_df


def assert_matches_sql(spark, data_dir):
    expected = run_corpus_sql(data_dir, queries_sql.FILTER_INTERACTIONS_SQL)
    assert_tables_equal(queries.filter_interactions(spark, data_dir), expected)


def collect_failing_ids(audit):
    return {
        name: sorted(row.doc_id for row in ids_df.collect())
        for name, ids_df in audit.failing.items()
    }


def words(n_words, n_distinct):
    return " ".join(f"é{i % n_distinct:03}" for i in range(n_words)) + "\x0b"


def test_common_filters_reject_documents_just_past_their_thresholds(spark):
    base_text = words(200, 200)
    texts = [
        base_text,
        words(199, 199),
        words(200, 100),
        words(200, 99),
        base_text.replace("é", "E", 20),
    ]
    texts += [
        base_text.replace("é", "E", 21),
        base_text.replace("é", "É"),
        base_text + "|",
        base_text,
        None,
        "",
    ]
    audit = FilterAudit.of(
        make_documents_df(spark, enumerate(texts)),
        common_filters(),
        lit(None).cast("string"),
    )
    assert collect_failing_ids(audit) == {
        "A": [1, 9, 10],
        "B": [3],
        "C": [5],
        "D": [7],
        "E": [8, 10],
    }
    assert collect_by_key(
        audit.survivors(*"ABCDE").select("doc_id", "part")
    ) == dict.fromkeys([0, 2, 4, 6])


def test_report_matches_brute_force_for_every_filter_order(spark, tiny_slices):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(0)
    texts = [
        "xx" if i % 3 == 0 else "".join(rng.choices("xyz", k=rng.randrange(7)))
        for i in range(200)
    ]
    marked_ids = set(range(0, 200, 7))
    ids = range(200)
    failing_ids = {
        "short": {i for i in ids if len(texts[i]) < 3},
        "has x": {i for i in ids if "x" in texts[i]},
        "copy": {i for i in ids if texts[i] in texts[:i]},
    }
    expected, shapley = {}, Counter()
    for part, part_ids in {None: set(ids[::2]), 1: set(ids[1::2])}.items():
        for order in permutations(failing_ids):
            remaining = part_ids
            for step, name in enumerate(order, start=1):
                failed = failing_ids[name] & part_ids
                failed_others = (
                    failing_ids[other] for other in failing_ids if other != name
                )
                id_sets = (
                    remaining - failed,
                    remaining & failed,
                    failed - remaining,
                    failed.difference(*failed_others),
                    remaining & failed & marked_ids,
                )
                expected[part, order, step, name] = tuple(map(len, id_sets))
                shapley[part, name] += len(remaining & failed)
                remaining = remaining - failed

    text = col("text")
    filters = {
        "short": predicate_filter(length(text) < 3),
        "has x": predicate_filter(text.contains("x")),
    }
    documents_df = make_df(spark, enumerate(texts), DOCUMENT_SCHEMA)
    part = expr("nullif(doc_id % 2, 0)")
    audit = FilterAudit.of(
        documents_df, filters | {"copy": duplicate_filter(text)}, part
    )
    report = audit.report(
        {
            "marked": make_df(
                spark, zip([*marked_ids, *marked_ids, None]), "doc_id bigint"
            )
        }
    ).collect()
    assert {
        (row.part, tuple(row.filter_order), row.step, row.filter): row[3:8]
        for row in report
    } == expected
    assert len(report) == len(expected) and all(
        row.shapley == shapley[row.part, row.filter] for row in report
    )


def test_saved_audit_accepts_external_filter_results(spark, tmp_path, tiny_slices):
    documents_df = make_documents_df(
        spark, [(1, "a"), (2, "b"), *[(3, "long")] * 10, (None, "long"), (4, "long")]
    )
    filters = {
        "short / odd=name": predicate_filter(length("text") < 2),
        "never": predicate_filter(lit(False)),
    }
    with scratch_scope(spark):
        FilterAudit.of(documents_df, filters, lit("all")).save(str(tmp_path))
    toxic_ids_df = make_df(spark, zip([2, 3, 3, None, 99]), "doc_id bigint")
    audit = FilterAudit.load(spark, str(tmp_path)).with_filter("toxic", toxic_ids_df)
    assert list(collect_failing_ids(audit).items()) == [
        ("short / odd=name", [1, 2]),
        ("never", []),
        ("toxic", [2] + [3] * 10),
    ]
    steps_df = (
        audit.report()
        .filter("filter = 'toxic' AND step != 2")
        .select("step", "kept", "removed", "redundant")
    )
    assert set(steps_df.collect()) == {(1, 3, 11, 0), (3, 2, 10, 1)}


def test_save_overwrites_previous_audit_atomically(spark, tmp_path, monkeypatch):
    def save_audit(name, condition):
        filters = {name: predicate_filter(expr(condition))}
        FilterAudit.of(
            make_documents_df(spark, [(1, "a"), (2, "b")]), filters, lit("all")
        ).save(str(tmp_path))

    def fail_on_filters_table(df, run, name):
        if name == "filters":
            raise RuntimeError("simulated stop")
        return publish(df, run, name)

    with pytest.raises(FileNotFoundError):
        FilterAudit.load(spark, str(tmp_path))
    save_audit("first", "doc_id = 1")
    save_audit("second", "doc_id = 2")
    monkeypatch.setattr(filter_audit, "publish", fail_on_filters_table)
    with pytest.raises(RuntimeError, match="simulated stop"):
        save_audit("third", "true")
    assert collect_failing_ids(FilterAudit.load(spark, str(tmp_path))) == {
        "second": [2]
    }


def test_matches_sql_on_stored_documents(spark, larger_dir):
    assert_matches_sql(spark, larger_dir)


def test_matches_sql_on_edge_case_rows(spark, tmp_path):
    documents = [
        (*row, None, [None, "", "a"][i % 3]) for i, row in enumerate(EDGE_CASE_ROWS)
    ]
    documents += [
        (30, generate_text(0, 300), None, "flawless"),
        (31, generate_text(0, 300), None, "a"),
    ]
    labels = [
        (0, 1, 1),
        (0, 1, 0),
        (1, None, None),
        (None, 1, 1),
        (21, 1, 0),
        (22, 0, 1),
        (31, 1, None),
        (99, 1, 1),
    ]
    assert_matches_sql(spark, write_corpus(tmp_path, documents, labels))


def test_matches_sql_on_empty_corpus(spark, tmp_path):
    assert_matches_sql(spark, write_corpus(tmp_path, []))


def test_rejects_invalid_filter_counts_and_reserved_column_names(spark):
    documents_df = make_documents_df(spark, [])
    noop_filter = predicate_filter(lit(False))
    for names in ("", "ABCDEFGH"):
        with pytest.raises(ValueError, match="filters"):
            FilterAudit.of(documents_df, dict.fromkeys(names, noop_filter), lit(""))
    with pytest.raises(ValueError, match="kept"):
        FilterAudit.of(documents_df, {"A": noop_filter}, lit("")).report(
            {"Kept": documents_df}
        )
