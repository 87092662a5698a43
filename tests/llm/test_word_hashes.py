"""Test word hashes computed directly from a batch's bytes against a per-word reference implementation."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from outskirts.llm.words import hash_words, split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, reference_word_hash


def assert_hashes_match_split_words(texts):
    words, (hashes, offsets) = split_words(texts), hash_words(texts)
    assert hashes.tolist() == [
        reference_word_hash(word)
        for word in words.distinct.take(words.codes).to_pylist()
    ]
    assert offsets.tolist() == words.bounds.tolist()


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()], ids=str)
def test_hashes_edge_case_texts_and_sliced_arrays(kind):
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS], kind)
    for row_slice in (slice(None), slice(5, 9), slice(0, 3), slice(0, 0)):
        assert_hashes_match_split_words(texts[row_slice])


def test_hashes_words_of_every_length_up_to_several_blocks():
    assert_hashes_match_split_words(
        pa.array([("Quick" * 7)[:length] for length in range(35)])
    )


def test_case_folding_preserves_word_boundaries():
    characters = [chr(code) for code in range(0x1F000) if not 0xD800 <= code < 0xE000]
    assert_hashes_match_split_words(
        pa.array(
            [
                f"a{char}b"
                for char in characters
                if char < "\u3100" or char != char.lower()
            ]
        )
    )


@settings(deadline=None)
@given(st.lists(st.text(), max_size=5))
def test_hashes_arbitrary_texts(texts):
    assert_hashes_match_split_words(pa.array(texts, pa.string()))


def test_similar_words_have_distinct_hashes_with_uniform_high_bits():
    numbers = [f"{number:08}" for number in range(400)]
    hashes, _ = hash_words(
        pa.array([first + second for first in numbers for second in numbers])
    )
    counts = np.bincount((hashes >> 56).astype(int), minlength=256)
    assert len(set(hashes)) == 160_000 and 500 < counts.min() and counts.max() < 750
