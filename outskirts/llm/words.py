"""Split batches of texts into dictionary-encoded words or chunks.

A few distinct words make up most of any text, so expensive per-word operations run only on the distinct values.
"""

import string
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from outskirts.llm.tasks import lengths_to_offsets, offsets_to_segment_ids, utf8_bytes

# Approximate number of input bytes that share one chunk dictionary.
DICTIONARY_BYTES = 32 << 20
_BLOCK_BYTES = 8
_BLOCK_MASKS = np.array(
    [256**length - 1 for length in range(_BLOCK_BYTES + 1)], np.uint64
)
# SplitMix64 constants: the generator's increment and the (shift, multiplier) rounds of its finalizer.
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_SPLITMIX_ROUNDS = (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)


def build_byte_lookup(characters: str) -> np.ndarray:
    """Return a boolean lookup table over all byte values that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


def look_up(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return ``table[data]`` for a ``build_byte_lookup`` table, without upcasting each byte to an index first."""
    return np.frombuffer(bytearray(data).translate(table.tobytes()), bool)


ALPHANUMERIC = build_byte_lookup(string.ascii_letters + string.digits)
_IS_WORD_BYTE = ALPHANUMERIC | (np.arange(256) >= 0x80)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words and their byte ranges in the batch; text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _slices(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    mask = look_up(_IS_WORD_BYTE, data)
    lead_positions = np.flatnonzero(data >= 0xC2)
    prefixes = data[lead_positions].astype(np.int32) << 8 | data[lead_positions + 1]
    # Exclude the spaces and punctuation in U+0080-00BF, U+2000-207F and U+3000-303F, matched by their first two bytes.
    for starts, width in (
        (lead_positions[prefixes < 0xC300], 2),
        (lead_positions[np.isin(prefixes, (0xE280, 0xE281, 0xE380))], 3),
    ):
        mask[starts[:, None] + np.arange(width)] = False
    return mask


def split_by_byte_mask(
    texts: pa.Array, mask_func: Callable[[np.ndarray], np.ndarray]
) -> TokenizedTexts:
    """Split texts into maximal runs of the bytes selected by ``mask_func``, preserving case."""
    data, text_offsets = utf8_bytes(texts)
    mask = mask_func(data)
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[text_offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    encoded = _slices(data[mask], lengths_to_offsets(ends - starts)).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
        starts,
        ends,
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words on whitespace and punctuation."""
    words = split_by_byte_mask(texts, _word_byte_mask)
    lowercased = pc.utf8_lower(words.distinct).dictionary_encode()
    return words._replace(
        distinct=lowercased.dictionary,
        codes=lowercased.indices.take(words.codes).to_numpy(),
    )


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in _SPLITMIX_ROUNDS:
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an unsigned 64-bit hash of each word that ``split_words`` finds, and each text's offsets into the hashes.

    Each word is read in 8-byte blocks, which are mixed with their position and summed. Words are never copied or
    looked up, so this costs a fraction of dictionary encoding.
    """
    padding, separator = (
        pa.scalar(text, texts.type) for text in (" " * _BLOCK_BYTES, "")
    )
    data, text_offsets = utf8_bytes(
        pc.binary_join_element_wise(pc.utf8_lower(texts), padding, separator)
    )
    starts, ends = (
        np.flatnonzero(np.diff(_word_byte_mask(data), prepend=False)).reshape(-1, 2).T
    )
    sliding_blocks = np.ndarray(
        max(0, len(data) - _BLOCK_BYTES), "<u8", data, strides=(1,)
    )

    def read_blocks(positions: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        return sliding_blocks[positions] & _BLOCK_MASKS.take(n_bytes, mode="clip")

    lengths = ends - starts
    hashes = _mix_hash_bits(read_blocks(starts, lengths))
    long_words = np.flatnonzero(lengths > _BLOCK_BYTES)
    tail_offsets = lengths_to_offsets((lengths[long_words] - 1) // _BLOCK_BYTES)
    segment_ids = offsets_to_segment_ids(tail_offsets)
    word_idx = long_words[segment_ids]
    block_idx = np.arange(1, len(segment_ids) + 1) - tail_offsets[segment_ids]
    tail_blocks = read_blocks(
        starts[word_idx] + block_idx * _BLOCK_BYTES,
        lengths[word_idx] - block_idx * _BLOCK_BYTES,
    )
    np.add.at(
        hashes,
        word_idx,
        _mix_hash_bits(tail_blocks + block_idx.view(np.uint64) * _SPLITMIX_INCREMENT),
    )
    return hashes, np.searchsorted(starts, text_offsets)


def group_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Yield groups of consecutive batches totaling about ``DICTIONARY_BYTES`` each."""
    group, group_bytes = [], 0
    for batch in batches:
        group.append(batch)
        group_bytes += batch.nbytes
        if group_bytes >= DICTIONARY_BYTES:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group


def map_chunks(
    batches: Iterable[pa.RecordBatch],
    find_split_points: Callable[[np.ndarray], np.ndarray],
    func: Callable[[pa.Array], pa.Array],
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    """Split each ``text`` at the byte offsets from ``find_split_points`` and apply ``func`` to the distinct chunks.

    Yields each batch with the values of all its chunks in order, and each text's offsets into those values.
    """

    def split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, text_offsets = utf8_bytes(texts)
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[find_split_points(data)] = is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        return _slices(data, split_points), np.searchsorted(split_points, text_offsets)

    for group in group_batches(batches):
        chunks, offsets_by_batch = zip(*(split_texts(batch["text"]) for batch in group))
        chunks = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
        values = func(chunks.dictionary)
        batch_starts = lengths_to_offsets([offsets[-1] for offsets in offsets_by_batch])
        for batch, offsets, start in zip(group, offsets_by_batch, batch_starts):
            yield batch, values.take(
                chunks.indices[start : start + offsets[-1]]
            ), offsets
