"""Test token files, sequence packing and token counts against the tokenizer libraries run on unchunked texts."""

import json
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from outskirts.llm import packing, queries, words
from outskirts.llm.encoding import Encoder, vocabulary_path
from outskirts.llm.token_counts import UnigramCounter, count_tokens
from outskirts.llm.token_files import (
    FileLayout,
    read_token_range,
    read_tokens,
    write_tokens,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import collect_by_key, get_physical_plan, collect_multiset

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


@cache
def tokenizer(name):
    return Tokenizer.from_file(vocabulary_path(name))


@cache
def encoder(name):
    return Encoder(tokenizer(name).to_str())


def reference_token_ids(name, text, end_id):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids + [end_id]


def encode_texts(text_encoder, texts):
    batches = [
        pa.record_batch({"text": pa.array(batch_texts, pa.string())})
        for batch_texts in (texts[:2], texts[2:])
        if batch_texts
    ]
    encoded_batches = text_encoder.encode(iter(batches), end_id=7)
    return [
        doc_token_ids.tolist()
        for _, ids, offsets in encoded_batches
        for doc_token_ids in np.split(ids, offsets[1:-1])
    ]


fragment_strategy = st.sampled_from(
    [*" \n\t.,!'aZ9é×İß́ 　ж日", "'s", "  ", "the", "<|endoftext|>"]
)
mixed_text_strategy = st.lists(
    st.one_of(fragment_strategy, st.characters(max_codepoint=0x900)), max_size=25
).map("".join)


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(max_examples=400, deadline=None)
@given(texts=st.lists(mixed_text_strategy, min_size=1, max_size=6))
def test_chunked_encoding_matches_whole_text_encoding(name, texts):
    assert encode_texts(encoder(name), texts) == [
        reference_token_ids(name, text, 7) for text in texts
    ]


def test_unrecognized_tokenizer_falls_back_to_whole_text_encoding(monkeypatch):
    monkeypatch.setattr(words, "DICTIONARY_BYTES", 1)
    config = json.loads(tokenizer(BYTES).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    custom_tokenizer = Tokenizer.from_str(json.dumps(config))
    texts = EDGE_CASE_TEXTS[1:]
    assert encode_texts(Encoder(json.dumps(config)), texts) == [
        custom_tokenizer.encode(text).ids + [7] for text in texts
    ]


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_round_trip_all_rows_in_order(spark, tmp_path, encoding, stored_as):
    write_tokens(
        make_documents_df(spark, EDGE_CASE_ROWS),
        str(tmp_path),
        vocabulary_path(WORDS),
        1,
        3,
        FileLayout(encoding),
    )
    rows = sorted(
        read_tokens(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = Counter(
        (doc_id, tuple(reference_token_ids(WORDS, text, 1)))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in rows) == expected
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(i for i, _ in EDGE_CASE_ROWS if i is not None),
    ]
    assert [row.start + row.n_tokens for row in rows] == np.cumsum(
        [len(row.ids) for row in rows]
    ).tolist()
    largest_file = max(
        tmp_path.glob("tokens/*.parquet"), key=lambda path: path.stat().st_size
    )
    assert any(
        stored_as in name
        for name in pq.read_metadata(largest_file).row_group(0).column(4).encodings
    )


def test_token_files_support_pushdown_and_range_reads(spark, tmp_path):
    rows = [(i, generate_text(i, 100)) for i in range(900)]
    path = str(tmp_path)
    layout = FileLayout(row_group_bytes=50_000, page_documents=10)
    write_tokens(
        make_documents_df(spark, rows), path, vocabulary_path(BYTES), 0, 3, layout
    )
    for metadata in map(pq.read_metadata, Path(path).glob("tokens/*.parquet")):
        columns = [metadata.row_group(0).column(i) for i in range(metadata.num_columns)]
        assert metadata.num_row_groups > 1 and all(
            c.has_column_index and c.has_offset_index for c in columns
        )
    plan = get_physical_plan(read_tokens(spark, path).filter("doc_id = 7").drop("ids"))
    assert "EqualTo(doc_id,7)" in plan and "ids" not in plan
    stream = [
        token for _, text in rows for token in reference_token_ids(BYTES, text, 0)
    ]
    for start, stop in [
        (0, 5),
        (1000, len(stream) - 999),
        (len(stream) - 3, 10**9),
        (8, 8),
        (10**9, 10**10),
    ]:
        parts = sorted(
            read_token_range(spark, path, start, stop).collect(),
            key=lambda row: row.start,
        )
        assert [token for part in parts for token in part.ids] == stream[start:stop]


def test_stored_tokens_query_matches_reference(spark, standard_dir):
    expected, start = {}, 0
    for doc_id, text in sorted(
        read_parquet_rows(standard_dir, "documents", "doc_id", "text")
    ):
        ids = np.array(reference_token_ids(WORDS, text, 1), "<u4")
        expected[doc_id], start = (start, len(ids), zlib.crc32(ids)), start + len(ids)
    assert collect_by_key(queries.stored_tokens(spark, standard_dir)) == expected


def blank_piece(length):
    return packing.Piece(0, 0, length, length, bytes(length * packing.ID_BYTES))


@given(st.lists(st.integers(1, 12), max_size=60))
def test_piece_placement_minimizes_sum_of_squares(lengths):
    windows = packing.OpenWindows(12)

    def sum_of_squares_after_placement(level, length):
        levels = windows.levels.copy()
        levels[level] -= 1
        levels[level + length] += 1
        return np.square(levels[1:-1]).sum()

    for length in lengths:
        candidates = [
            level for level in range(13 - length) if level == 0 or windows.levels[level]
        ]
        assert windows.best_level(length) == min(
            candidates,
            key=lambda level: (sum_of_squares_after_placement(level, length), -level),
        )
        windows.place(blank_piece(length))


def test_sum_of_squares_packing_is_efficient_without_splitting_short_documents():
    lengths = random.Random(0).choices(range(1, 700), k=20_000)
    windows = list(packing.pack_windows(map(blank_piece, lengths), 1024, min_gap=1024))
    assert sorted(piece.length for window in windows for piece in window) == sorted(
        lengths
    )
    assert sum(lengths) > 0.99 * 1024 * len(windows)


def test_partial_windows_are_flushed_at_open_token_limit(monkeypatch):
    monkeypatch.setattr(packing, "OPEN_TOKENS", 100)
    documents = iter([blank_piece(6)] * 1000)
    assert (
        sum(
            piece.length
            for piece in next(packing.pack_windows(documents, 10, min_gap=1))
        )
        == 10
    )
    assert len(list(documents)) == 990


def test_packed_sequences_contain_each_token_exactly_once(spark):
    sequences = packing.pack_sequences(
        make_documents_df(spark, EDGE_CASE_ROWS),
        vocabulary_path(BYTES),
        end_id=0,
        length=64,
    )
    packed_tokens = Counter()
    sequence_lengths = defaultdict(int)
    for piece in sorted(
        packing.explode_pieces(sequences).collect(), key=lambda piece: piece.offset
    ):
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and 0 < piece.length == len(piece.ids) // 4
        )
        sequence_lengths[piece.sequence_id] += piece.length
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        packed_tokens.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        )
    documents = [
        (doc_id, reference_token_ids(BYTES, text, 0)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in documents
        for token in enumerate(ids)
    )
    assert max(sequence_lengths.values()) == 64


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(i, generate_text(i, i % 40)) for i in range(200)]
    forward, backward = (
        make_documents_df(spark, ordered_rows).coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    )
    first, second = (
        packing.pack_sequences(docs, vocabulary_path(BYTES), 0, 128)
        for docs in (forward, backward)
    )
    assert first.collect() == second.collect()


def test_packed_pieces_query_has_low_padding_overhead(spark, standard_dir):
    ids = {
        i: reference_token_ids(BYTES, text, 0)
        for i, text in read_parquet_rows(standard_dir, "documents", "doc_id", "text")
    }
    pieces = queries.packed_pieces(spark, standard_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
    n_tokens = sum(map(len, ids.values()))
    assert (
        sum(piece.length for piece in pieces)
        == n_tokens
        > 0.99 * 1024 * len({p.sequence_id for p in pieces})
    )


def make_unigram_tokenizer(scores, byte_fallback):
    fallback = (
        [(f"<0x{byte:02X}>", 0.0) for byte in range(256)] if byte_fallback else []
    )
    return Tokenizer(
        models.Unigram([("<unk>", 0.0), *fallback, *scores.items()], 0, byte_fallback)
    )


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(
        st.text("ab▁.é", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
        max_size=25,
    ),
    st.lists(st.text("ab▁.é日€", max_size=20), min_size=1, max_size=4),
    st.booleans(),
)
def test_counts_match_unigram_model_with_ties_and_unknown_characters(
    scores, texts, byte_fallback
):
    counter = UnigramCounter(scores, byte_fallback)
    model = make_unigram_tokenizer(scores, byte_fallback)
    ((_, counts, offsets),) = words.map_chunks(
        [pa.record_batch({"text": texts})], counter.cuts, counter.counts
    )
    assert [
        chunk_counts.sum()
        for chunk_counts in np.split(counts.to_numpy(), offsets[1:-1])
    ] == [len(model.encode(t)) for t in texts]


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0, "c": -9.0}
    assert make_unigram_tokenizer(scores, False).encode("abcd").tokens == [
        "a",
        "b",
        "cd",
    ]
    assert UnigramCounter(scores, False).counts(pa.array(["abcd"])).to_pylist() == [3]


def test_token_counts_match_reference_on_edge_cases_and_stored_documents(
    spark, standard_dir
):
    processor = SentencePieceProcessor(model_file=vocabulary_path(PIECES))
    model = make_unigram_tokenizer(
        {processor.id_to_piece(i): processor.get_score(i) for i in range(259, 32_000)},
        True,
    )

    def expected_counts(rows):
        return Counter(
            (doc_id, len(model.encode(processor.normalize(text or ""))))
            for doc_id, text in rows
        )

    assert collect_multiset(
        count_tokens(make_documents_df(spark, EDGE_CASE_ROWS), vocabulary_path(PIECES))
    ) == expected_counts(EDGE_CASE_ROWS)
    stored_rows = read_parquet_rows(standard_dir, "documents", "doc_id", "text")
    assert collect_multiset(
        queries.token_counts(spark, standard_dir)
    ) == expected_counts(stored_rows)


def test_empty_input_produces_no_tokens(spark, tmp_path):
    empty_df = make_documents_df(spark, [])
    write_tokens(empty_df, str(tmp_path), vocabulary_path(WORDS), end_id=1, shards=2)
    assert read_tokens(spark, str(tmp_path)).isEmpty()
    assert packing.pack_sequences(empty_df, vocabulary_path(BYTES), end_id=0).isEmpty()
    assert count_tokens(empty_df, vocabulary_path(PIECES)).isEmpty()
