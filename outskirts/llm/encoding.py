"""Encode full texts to token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from outskirts.llm.tasks import cache_per_worker, iter_batch_slices, iter_text_batches
from outskirts.llm.words import ALPHANUMERIC, build_byte_lookup, look_up, map_chunks

# Normalizers and pre-tokenizers known not to depend on context across the chunk boundaries used below.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SUPPORTED_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SUPPORTED_PRE_TOKENIZERS = (
    [
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": True,
        }
    ],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
)
_IS_DELIMITER = build_byte_lookup(" \n.,!?;:")
_IS_VISIBLE_ASCII = build_byte_lookup("".join(map(chr, range(0x21, 0x7F))))
# 0xC3-0xDF are the UTF-8 lead bytes of U+00C0 to U+07FF, a range that contains no whitespace.
_IS_VISIBLE_LEAD_BYTE = _IS_VISIBLE_ASCII | np.isin(np.arange(256), range(0xC3, 0xE0))
_TWO_BYTE_END = 0x800


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def _supports_wordwise_encoding(config: dict) -> bool:
    def get_steps(component: dict | None, key: str) -> list[dict]:
        return component.get(key, [component]) if component else []

    def is_chunk_safe(token: dict) -> bool:
        return bool(re.fullmatch(r"<[|/\w]+>", token["content"])) and not (
            token["lstrip"] or token["rstrip"]
        )

    return (
        all(
            step in _SUPPORTED_NORMALIZERS
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and get_steps(config["pre_tokenizer"], "pretokenizers")
        in _SUPPORTED_PRE_TOKENIZERS
        and all(map(is_chunk_safe, config["added_tokens"]))
    )


class Encoder:
    """Produces the same ids as running the tokenizer on each full text, without adding special tokens.

    Texts are split at boundaries the tokenizer would use anyway, and each distinct chunk is tokenized once. Chunks that
    are a single plain word go directly to the tokenizer's model. Unsupported tokenizer configs fall back to encoding
    full texts, which is much slower. As in ``tokenizers``, a literal special token in a text maps to its own id.
    """

    def __init__(self, config: str):
        self._tokenizer = Tokenizer.from_str(config)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._symbols = (
            self._plain_symbols()
            if _supports_wordwise_encoding(json.loads(config))
            else {}
        )
        letters = [chr(code) for code in self._symbols if code != ord(" ")]
        self._plain_word = f"^ ?[{''.join(letters)}]+$" if letters else "^$"
        self._ends_word = np.tile(ALPHANUMERIC, (256, 1))
        for letter in letters:
            if not letter.isascii():
                self._ends_word[tuple(letter.encode())] = True

    def _plain_symbols(self) -> dict[int, str]:
        """Map the leading space, and each letter that does not split a word, to its pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        probes = {
            code: pre_tokenize(f"a{chr(code)}a")
            for code in range(_TWO_BYTE_END)
            if chr(code).isalpha()
        }
        letters = {
            code: words[0][1:-1] for code, words in probes.items() if len(words) == 1
        }
        return {ord(" "): pre_tokenize(" a")[0][:-1], **letters}

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return split offsets: between a word and punctuation, before whitespace, and after an isolated newline."""
        if not self._symbols:
            return np.empty(0, np.int64)
        offsets = np.flatnonzero(look_up(_IS_DELIMITER, data))
        delimiters = data[offsets]
        prev_bytes = data[offsets - 1]
        after_word = self._ends_word[data.take(offsets - 2, mode="clip"), prev_bytes]
        is_split = after_word | (
            (delimiters <= ord(" ")) & _IS_VISIBLE_ASCII[prev_bytes]
        )
        line_starts = offsets[is_split & (delimiters == ord("\n"))] + 1
        return np.concatenate(
            [
                offsets[is_split],
                line_starts[_IS_VISIBLE_LEAD_BYTE[data.take(line_starts, mode="clip")]],
            ]
        )

    def _chunk_ids(self, chunks: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        symbols = self._symbols

        def encode_batch(batch: pa.Array) -> pa.Array:
            plain_mask = (
                pc.match_substring_regex(batch, self._plain_word)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids = [
                (
                    [token.id for token in tokenize(chunk.translate(symbols))]
                    if is_plain
                    else encode(chunk, add_special_tokens=False).ids
                )
                for chunk, is_plain in zip(
                    batch.to_numpy(zero_copy_only=False), plain_mask
                )
            ]
            return pa.array(ids, pa.list_(pa.int32()))

        return pa.concat_arrays(
            [
                encode_batch(chunks[batch_slice])
                for batch_slice in iter_batch_slices(chunks)
            ]
        )

    def encode(
        self, batches: Iterator[pa.RecordBatch], end_id: int
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield ``(batch, token_ids, offsets)`` in small batches, appending ``end_id`` to the ids of each ``text``."""
        for batch, chunk_ids, offsets in map_chunks(
            iter_text_batches(batches), self._cuts, self._chunk_ids
        ):
            offsets = chunk_ids.offsets.to_numpy()[offsets]
            yield batch, np.insert(
                chunk_ids.flatten().to_numpy(), offsets[1:], end_id
            ), offsets + np.arange(len(offsets))


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], Encoder]:
    """Return a getter for a per-worker encoder. The file is read on the driver, so executors do not need a copy."""
    return cache_per_worker(
        spark, Encoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )
