"""Test the corpus pipeline end to end and by stage. The email address and phone number are fictitious."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from outskirts.llm import latent_space, queries
from outskirts.llm.encoding import vocabulary_path
from outskirts.llm.identifiers import find_identifiers
from outskirts.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import collect_by_key, make_df, collect_multiset


def test_packed_output_contains_documents_that_pass_all_stages(spark, larger_dir):
    token_ids_by_doc = {}
    for chunk in sorted(
        corpus_pipeline.run(spark, larger_dir).collect(), key=lambda chunk: chunk.start
    ):
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    packed_texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    original_texts = dict(read_parquet_rows(larger_dir, "documents", "doc_id", "text"))
    toxic_ids = [
        doc_id
        for doc_id, label in read_parquet_rows(larger_dir, "labels", "doc_id", "toxic")
        if label
    ]

    assert np.mean([doc_id in packed_texts for doc_id in toxic_ids]) < 0.15
    assert (
        len(set(packed_texts.values()))
        == len(packed_texts)
        > 0.75 * len(original_texts)
    )
    assert not any(
        item in text
        for (item,) in read_parquet_rows(larger_dir, "benchmark", "text")
        for text in packed_texts.values()
    )
    assert not any(map(find_identifiers, packed_texts.values()))
    assert all(
        text == original_texts[doc_id]
        for doc_id, text in packed_texts.items()
        if not find_identifiers(original_texts[doc_id])
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_every_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, standard_dir, rows
):
    documents_df = make_documents_df(spark, rows)
    scored_rows = documents_df.select(
        "doc_id",
        "text",
        queries.train_toxicity_model(spark, standard_dir).score(documents_df),
    ).collect()
    duplicate_rows = [*EDGE_CASE_ROWS[1:4], (None, None), (22, generate_text(3, 60))]
    expected = {
        "toxicity": [
            (doc_id, text) for doc_id, text, score in scored_rows if score < 0.3
        ],
        "simhash_near_dedup": [
            row for row in dict.fromkeys(rows) if row not in duplicate_rows
        ],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, documents_df, standard_dir))
        assert result_df.columns == documents_df.columns and collect_multiset(
            result_df
        ) == collect_multiset(make_documents_df(spark, expected.get(name, rows)))
    assert len(expected["toxicity"]) >= len(rows) - 1
    assert corpus_pipeline.pack(spark, documents_df, standard_dir).filter(
        "start = 0"
    ).count() == len(rows)


def test_decontamination_fits_latent_space_on_all_documents(
    spark, tmp_path, monkeypatch
):
    passage_counts = set()
    original_gram_product = latent_space._gram_product

    def spy_gram_product(passages_df, *args):
        passage_counts.add(passages_df.count())
        return original_gram_product(passages_df, *args)

    monkeypatch.setattr(latent_space, "_gram_product", spy_gram_product)
    make_df(
        spark, [(1, generate_text(1, 20))], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    documents_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "concat('w', id, ' v', id) AS text"
    )
    assert (
        corpus_pipeline.remove_benchmark_items(
            spark, documents_df, str(tmp_path)
        ).count()
        == 30_000
    )
    assert passage_counts == {30_001}


def test_pii_masking_updates_n_chars(spark, standard_dir):
    rows = [
        (1, "to a@example.org or +1 555 010 0000", 35),
        (2, "clean", None),
        (3, None, 9),
    ]
    documents_df = make_df(spark, rows, "doc_id bigint, text string, n_chars bigint")
    masked_df = corpus_pipeline.mask_personal_data(spark, documents_df, standard_dir)
    assert collect_by_key(masked_df) == {
        1: ("to [EMAIL] or [PHONE]", 21),
        2: ("clean", None),
        3: (None, 9),
    }
