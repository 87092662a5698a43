"""Test license scanning against brute-force sliding-window matching."""

import random
import re
from collections import Counter

import pytest

from outskirts.llm import licenses, queries
from outskirts.llm.license_templates import (
    LICENSE_FAMILIES,
    LICENSE_NOTICES,
    DEFAULT_TEMPLATES,
)
from outskirts.llm.licenses import Template, scan_licenses
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import collect_by_key, get_physical_plan


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def places(text, templates):
    words = split_words(text)
    phrases = [(split_words(template.text), template.label) for template in templates]
    return [
        (start, label)
        for start in range(len(words))
        for phrase, label in phrases
        if words[start : start + len(phrase)] == phrase
    ]


def test_finds_every_occurrence_of_exact_phrases(spark):
    templates = [
        *LICENSE_FAMILIES,
        Template("overlapping", "by by by by"),
        Template("one word", "Kelvin"),
    ]
    fragments = "GNU General Public License|gnu general|public license|cc|by|BY-by|mit|Apache|license,|émit|\n".split(
        "|"
    )
    rows = [
        (100 + seed, " ".join(random.Random(seed).choices(fragments, k=60)))
        for seed in range(40)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        *[(None, "MIT license")] * 2,
        (None, "cc by " * 5000),
        (20, f"{LONG_TEXT} cc_by"),
    ]
    result = scan_licenses(make_documents_df(spark, rows), templates).collect()
    actual = Counter(
        (row.doc_id, row.n_words, tuple((m.start, m.label) for m in row.matches))
        for row in result
    )
    assert actual == Counter(
        (doc_id, len(split_words(text)), tuple(places(text, templates)))
        for doc_id, text in rows
    )


def test_fuzzy_matches_are_merged_across_diagonals_and_scored_by_edit_distance(spark):
    (notice,) = [
        template for template in LICENSE_NOTICES if template.label == "mit-notice"
    ]
    words = split_words(notice.text)
    variants = {
        0: words,
        1: words[:6]
        + ["very", "truly"]
        + words[6:14]
        + words[15:20]
        + ["changed"]
        + words[21:],
        2: words + words,
        3: words[:10],
        4: [word for start in range(27, -1, -3) for word in words[start : start + 3]],
    }
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 7)} {' '.join(variant)} {generate_text(9, 5)}",
        )
        for doc_id, variant in variants.items()
    ]
    matches_by_doc = collect_by_key(
        scan_licenses(make_documents_df(spark, rows), [notice]).select(
            "doc_id", "matches"
        )
    )
    n_words = len(words)
    assert {
        doc_id: [(m.start, m.end, m.score) for m in matches]
        for doc_id, matches in matches_by_doc.items()
    } == {
        0: [(7, 7 + n_words, 1)],
        1: [(7, 8 + n_words, 1 - 4 / n_words)],
        2: [(7, 7 + n_words, 1), (7 + n_words, 7 + 2 * n_words, 1)],
        3: [],
        4: [],
    }


def reference_template_matches(text, template):
    """Return (start, end, score) for the locally best matches, using the template's edit distance at every end offset."""
    words = split_words(text)
    template_words = split_words(template.text)
    column = [(edits, 0) for edits in range(len(template_words) + 1)]
    best_by_end = [column[-1]]
    for end, word in enumerate(words, start=1):
        prev_column, column = column, [(0, end)]
        for row, template_word in enumerate(template_words):
            transitions = (
                (prev_column[row], template_word != word),
                (prev_column[row + 1], 1),
                (column[-1], 1),
            )
            column.append(
                min((edits + cost, start) for (edits, start), cost in transitions)
            )
        best_by_end.append(column[-1])
    ranks = [(edits, -end) for end, (edits, _) in enumerate(best_by_end)]
    radius = len(template_words) // 2
    local_minima = [
        end
        for end, rank in enumerate(ranks)
        if rank == min(ranks[max(0, end - radius) : end + radius + 1])
    ]
    scored_matches = [
        (best_by_end[end][1], end, 1 - best_by_end[end][0] / len(template_words))
        for end in local_minima
    ]
    return [match for match in scored_matches if match[2] >= template.min_score - 1e-9]


@pytest.mark.parametrize("piece_ends", [512, 5], ids=["whole spans", "in pieces"])
def test_fuzzy_matches_agree_with_reference_edit_distance(
    spark, monkeypatch, piece_ends
):
    monkeypatch.setattr(licenses, "PIECE_ENDS", piece_ends)
    rng = random.Random(0)

    def apply_edits(notice, edit_rate, replacements):
        words = split_words(notice.text)
        for position in rng.sample(range(len(words)), round(edit_rate * len(words))):
            words[position] = rng.choice(replacements).format(words[position])
        return " ".join(words)

    substituted_texts = [
        f"{generate_text(i, i % 9)} {apply_edits(LICENSE_NOTICES[i % 8], 0.2, ['other'])} {generate_text(i, i % 5)}"
        for i in range(240)
    ]
    mixed_edit_texts = [
        " ".join(
            apply_edits(LICENSE_NOTICES[i % 8], 0.3, ["x", "", "{} the"])
            for _ in range(1 + i % 3)
        )
        for i in range(120)
    ]
    rows = list(enumerate(substituted_texts + mixed_edit_texts))
    matches_by_doc = collect_by_key(
        scan_licenses(make_documents_df(spark, rows), LICENSE_NOTICES).select(
            "doc_id", "matches"
        )
    )
    assert all(matches_by_doc[doc_id] for doc_id in range(len(substituted_texts)))
    for doc_id, text in rows:
        expected = {
            (*match, notice.label)
            for notice in LICENSE_NOTICES
            for match in reference_template_matches(text, notice)
        }
        assert sorted(
            (m.start, m.end, m.score, m.label) for m in matches_by_doc[doc_id]
        ) == sorted(expected)


def test_every_default_template_matches_its_own_text(spark):
    result_df = scan_licenses(
        make_documents_df(
            spark, [(i, t.text) for i, t in enumerate(DEFAULT_TEMPLATES)]
        ),
        DEFAULT_TEMPLATES,
    )
    assert all(
        i in template_ids
        for i, template_ids in collect_by_key(
            result_df.select("doc_id", "matches.template")
        ).items()
    )


def test_scan_plan_has_no_python_udfs_or_cross_joins(spark, standard_dir, monkeypatch):
    monkeypatch.setattr(licenses, "materialize", lambda df: df)
    plan = get_physical_plan(queries.license_mentions(spark, standard_dir))
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plan)


def test_handles_empty_input_and_rejects_invalid_templates(spark):
    assert scan_licenses(make_documents_df(spark, []), LICENSE_FAMILIES).isEmpty()
    for templates in ([], [Template("blank", "...")], [Template("anything", "a b", 0)]):
        with pytest.raises(ValueError, match="template"):
            scan_licenses(make_documents_df(spark, []), templates)


def test_license_mentions_query_matches_reference(spark, larger_dir):
    result = collect_by_key(queries.license_mentions(spark, larger_dir))
    for doc_id, text in read_parquet_rows(larger_dir, "documents", "doc_id", "text"):
        matches = places(text, LICENSE_FAMILIES)
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        *base_values, all_labels, score = result[doc_id]
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert base_values == [
            len(split_words(text)),
            len(matches),
            *start_bounds,
            ",".join(labels),
        ]
        assert set(labels) <= set(all_labels.split(",")) and score == bool(all_labels)
