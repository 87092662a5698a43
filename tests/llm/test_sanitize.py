"""Test PII detection against reference regexes and disclosure against hand-computed values. All PII is synthetic."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from outskirts.llm import disclosure, queries, sanitize
from outskirts.llm.identifiers import PII_KINDS, find_identifiers
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    read_parquet_rows,
)
from tests.support import collect_by_key, collect_multiset


def reference_pii_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match):
        return (
            sum(
                d if i % 2 == 0 else d * 2 - 9 * (d > 4)
                for i, d in enumerate(extract_digits(match)[::-1])
            )
            % 10
            == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
        ),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    ]
    matches = [
        (m.start(), k, m.end())
        for k, (pattern, is_valid) in enumerate(rules)
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return [(PII_KINDS[kind], start, end) for start, kind, end in sorted(matches)]


PII_FRAGMENTS = [
    *"@.+-_ (é\n",
    "a",
    "0",
    "255",
    "256",
    "a@b.c",
    "1.2.3",
    "4111 1111 1111 1111",
    "+1 (555) 010-",
    "0000000",
]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=14).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert find_identifiers(text) == reference_pii_spans(text)


def test_long_character_runs_avoid_quadratic_time():
    assert (
        find_identifiers("a" * 10**6 + " @ " + "1" * 10**6 + " 1.2.3." + "9" * 10**4)
        == []
    )


# "Okonkwo" and "Plumber" co-occur with only one email address, but "Plumber" shares its prefix with the common "plums".
PII_DOCUMENTS = [
    (i, f"é{i} Okonkwo the Plumber, write to {name}@example.org")
    for i, name in enumerate(["ok", "ok", "OK"])
]
BACKGROUND_DOCUMENTS = [(i, f"write to the plums {i}") for i in range(3, 40)]


def test_disclosure_is_mutual_information_over_information_content(spark):
    disclosures = collect_by_key(
        sanitize.term_disclosures(
            make_documents_df(
                spark, PII_DOCUMENTS + BACKGROUND_DOCUMENTS + [(40, "a plumber")]
            )
        )
    )
    assert disclosures["okonkwo"] == disclosures["oko*"] == pytest.approx(1)
    assert disclosures["plumber"] == pytest.approx(
        math.log(3 * 41 / (3 * 4)) / math.log(41 / 3)
    )
    assert (
        disclosures["plu*"] == pytest.approx(0)
        and "é0" not in disclosures
        and "example" not in disclosures
    )


def reference_disclosures(texts):
    """Compute disclosure by brute force over all entity-term pairs, given space-separated words and email addresses."""
    docs_by_term = defaultdict(set)
    docs_by_nearby_pair = defaultdict(set)
    for doc_id, tokens in enumerate(map(str.split, texts)):
        for position, token in enumerate(tokens):
            for term in (
                [token] if "@" in token else [token.lower(), f"{token[:3].lower()}*"]
            ):
                docs_by_term[term].add(doc_id)
                for neighbor in (
                    tokens[max(0, position - 5) : position + 6]
                    if token.istitle()
                    else ()
                ):
                    docs_by_nearby_pair[neighbor, term].add(doc_id)
    disclosures = {}
    for entity, entity_docs in docs_by_term.items():
        for term in (
            docs_by_term if "@" in entity and len(entity_docs) < len(texts) else ()
        ):
            n_shared = len(
                entity_docs & docs_by_term[term]
                if len(entity_docs) >= 3
                else docs_by_nearby_pair.get((entity, term), ())
            )
            if "@" not in term and n_shared >= (3 if len(entity_docs) >= 3 else 1):
                mutual_information = math.log(
                    n_shared * len(texts) / (len(entity_docs) * len(docs_by_term[term]))
                )
                disclosures[term] = max(
                    disclosures.get(term, -math.inf),
                    mutual_information / math.log(len(texts) / len(entity_docs)),
                )
    return disclosures


@pytest.mark.parametrize("above", [None, 0.9, 0.61])
def test_pruning_and_tiling_preserve_disclosures(spark, monkeypatch, above):
    monkeypatch.setattr(disclosure, "TILE_MEMBERS", 2)
    rng = random.Random(0)

    def generate_tokens(person):
        probabilities = {"Name": 1, "town": 0.8, "job": 0.5}
        quasi_identifiers = [
            f"{kind}{person}"
            for kind, probability in probabilities.items()
            if rng.random() < probability
        ]
        emails = [f"p{person}@example.org", f"q{person}@example.org"][
            : rng.choice([0, 1, 2, 2, 2, 2])
        ]
        return [
            *(f"w{rng.randrange(300)}" for _ in range(6)),
            *quasi_identifiers,
            *emails,
        ]

    people_per_doc = [
        [int(120 * rng.random() ** 2) for _ in range(rng.randint(0, 3))]
        for _ in range(300)
    ]
    texts = [
        " ".join(word for person in people for word in generate_tokens(person))
        for people in people_per_doc
    ]
    expected = {
        term: value
        for term, value in reference_disclosures(texts).items()
        if above is None or value > above
    }
    assert len({round(value, 6) for value in expected.values()}) > 10
    actual = sanitize.term_disclosures(
        make_documents_df(spark, enumerate(texts)), above=above
    )
    assert collect_by_key(actual) == pytest.approx(expected)


def test_duplicated_long_email_list_generates_about_one_pair_per_word(
    spark, monkeypatch
):
    captured_pairs = []
    original_document_pairs = disclosure.document_pairs

    def spy_document_pairs(*tables):
        captured_pairs.append(original_document_pairs(*tables))
        return captured_pairs[-1]

    monkeypatch.setattr(disclosure, "document_pairs", spy_document_pairs)
    email_list = " ".join(f"n{i} p{i}@example.org" for i in range(20_000))
    rows = [
        *[(0, email_list)] * 3,
        (1, " ".join(f"n{i}" for i in range(0, 20_000, 2))),
        *BACKGROUND_DOCUMENTS,
    ]
    disclosures = collect_by_key(
        sanitize.term_disclosures(make_documents_df(spark, rows), above=0.9)
    )
    assert {term for term in disclosures if "*" not in term} == {
        f"n{i}" for i in range(1, 20_000, 2)
    }
    assert captured_pairs[0].count() <= 3 * 20_000


@pytest.mark.parametrize("copies", [1, 2])
def test_redacts_rare_name_near_rare_entity(spark, copies):
    rows = [
        (0, "Ferreira and one two three: Plums Okonkwo lives at ok@example.org")
    ] * copies
    texts = collect_multiset(
        sanitize.sanitize(make_documents_df(spark, rows + BACKGROUND_DOCUMENTS))
        .filter("doc_id = 0")
        .select("text")
    )
    assert texts == {
        ("Ferreira and one two three: Plums [REMOVED] lives at [EMAIL]",): copies
    }


def test_overwrites_existing_spans_column_unless_output_is_renamed(spark):
    documents = make_documents_df(spark, [(0, "10.0.0.1")])
    assert sanitize.sanitize(documents).first().spans == [("ip", 0, 8)]
    assert sanitize.sanitize(documents, spans="changes").first().spans == "own"


@pytest.mark.parametrize("broadcast_bytes", [1000, 0], ids=["broadcast", "joined"])
def test_disclosing_terms_are_generalized_or_removed(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(sanitize, "BROADCAST_BYTES", broadcast_bytes)
    result = collect_by_key(
        sanitize.sanitize(
            make_documents_df(spark, PII_DOCUMENTS + BACKGROUND_DOCUMENTS)
        ).select("doc_id", "text", "spans")
    )
    spans = [("removed", 3, 10), ("generalized", 15, 22), ("email", 33, 47)]
    masked = {
        i: (f"é{i} [REMOVED] the Plu*, write to [EMAIL]", spans) for i in range(3)
    }
    assert result == masked | {i: (text, []) for i, text in BACKGROUND_DOCUMENTS}


def test_redacts_name_regardless_of_distance_from_email(spark):
    body = "write to the plums " * 100
    pii_rows = [
        (i, f"Okonkwo {body} ok@example.org, ok@example.org, desk{i}@example.org")
        for i in range(3)
    ]
    documents = make_documents_df(spark, pii_rows + BACKGROUND_DOCUMENTS)
    assert collect_by_key(sanitize.term_disclosures(documents)).get(
        "okonkwo"
    ) == pytest.approx(1)
    masked = {i: f"[REMOVED] {body} [EMAIL], [EMAIL], [EMAIL]" for i in range(3)}
    assert collect_by_key(
        sanitize.sanitize(documents).select("doc_id", "text")
    ) == masked | dict(BACKGROUND_DOCUMENTS)


@pytest.mark.parametrize(
    "everywhere, alone", [(False, "takes zidovex"), (True, "takes [REMOVED]")]
)
def test_policy_can_redact_disclosing_terms_in_documents_without_protected_entity(
    spark, everywhere, alone
):
    rows = [
        (0, "takes zidovex"),
        *[(1, "takes zidovex for Grey Fever")] * 9,
        *[(2, "takes tea for two")] * 90,
    ]
    policy = sanitize.RedactionPolicy(protected=("grey fever",), everywhere=everywhere)
    texts = collect_multiset(
        sanitize.sanitize(make_documents_df(spark, rows), policy).select("text")
    )
    assert texts == {
        (alone,): 1,
        ("takes [REMOVED] for [PROTECTED]",): 9,
        ("takes tea for two",): 90,
    }


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (30, LONG_TEXT + " 10.0.0.1"),
        (None, "+1.2.3.4@ab.cd, +30569309025904"),
    ]
    documents = make_documents_df(spark, EDGE_CASE_ROWS + extra_rows)
    result = sanitize.sanitize(documents)
    assert result.columns == documents.columns
    expected = [*EDGE_CASE_ROWS, (30, LONG_TEXT + " [IP]"), (None, "[EMAIL], [PHONE]")]
    assert collect_multiset(result.select("doc_id", "text")) == Counter(expected)
    assert sanitize.sanitize(documents.limit(0)).isEmpty()


def test_entity_in_every_document_has_no_disclosing_terms(spark):
    documents = make_documents_df(spark, [(1, "ask a@example.org")] * 5)
    assert collect_multiset(sanitize.sanitize(documents).select("text")) == {
        ("ask [EMAIL]",): 5
    }


def test_personal_data_query_matches_reference(spark, larger_dir):
    result = collect_by_key(queries.personal_data(spark, larger_dir))
    for doc_id, text in read_parquet_rows(larger_dir, "documents", "doc_id", "text"):
        spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_pii_spans(text)
        ]
        *counts, digest, all_spans = result[doc_id]
        assert counts == [
            sum(span.startswith(kind) for span in spans) for kind in PII_KINDS
        ]
        assert digest == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            span for span in all_spans.split(",") if span.startswith(PII_KINDS)
        ] == spans
        assert spans or not all_spans
