"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a text. The Viterbi recurrence then tracks the best score
and its token count at each position, so no lattice or backtracking is needed.
"""

from collections.abc import Iterator, Mapping
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from outskirts.llm.tasks import (
    lengths_to_offsets,
    cache_per_worker,
    iter_batch_slices,
    iter_text_batches,
    utf8_bytes,
    clean_text,
)
from outskirts.llm.words import look_up, map_chunks

# Unigram tokenizers score an unknown character this far below their lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class UnigramCounter:
    """Counts the tokens in the highest-scoring segmentation of normalized text.

    Follows the unigram model of the ``tokenizers`` library. Scores are summed in double precision, and ties between
    paths to a position go to the longest final piece. With ``byte_fallback``, an out-of-vocabulary character counts
    as one token per UTF-8 byte; otherwise consecutive unknown characters fuse into one token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        # 0xFF never occurs in valid UTF-8, so it is a safe separator between pieces.
        vocab_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in scores), np.uint8
        )
        self._inside_a_piece = np.zeros((256, 256), bool)
        self._inside_a_piece[vocab_bytes[:-1], vocab_bytes[1:]] = True
        self._marks = [
            delimiter.encode()
            for delimiter in f"{_SPACE_MARK}\n.,!?;:"
            if byte_fallback or delimiter in scores
        ]
        self._starts_mark = np.isin(
            np.arange(256), [delimiter[0] for delimiter in self._marks]
        )

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return split points before spaces or punctuation that no piece spans, so every segmentation shares them."""
        positions = np.flatnonzero(look_up(self._starts_mark, data))
        _, second_byte, third_byte = _SPACE_MARK.encode()
        is_space = (data.take(positions + 1, mode="clip") == second_byte) & (
            data.take(positions + 2, mode="clip") == third_byte
        )
        return positions[
            (is_space | (data[positions] < 0x80))
            & ~self._inside_a_piece[data[positions - 1], data[positions]]
        ]

    def _admit(self, characters: set[str]) -> None:
        """Add unknown characters to the automaton, with a token count of 0 if consecutive unknowns are fused."""
        for character in characters:
            if character not in self._automaton:
                n_tokens = len(character.encode()) if self._byte_fallback else 0
                self._automaton.add_word(character, (1, self._unknown_score, n_tokens))
        self._automaton.make_automaton()

    def _count(self, chunk: str) -> int:
        # Entry i describes the best path ending at character i. The last entry (index -1) is the empty path.
        n_chars = len(chunk)
        best_scores = [-inf] * n_chars + [0.0]
        counts = [0] * (n_chars + 1)
        last_piece_tokens = [1] * (n_chars + 1)
        # Matches are ordered by end position, longest first, so the strict comparison implements the tie-break.
        for end, (length, score, n_tokens) in self._automaton.iter(chunk):
            prev_end = end - length
            score += best_scores[prev_end]
            if score > best_scores[end]:
                best_scores[end], last_piece_tokens[end] = score, n_tokens
                counts[end] = counts[prev_end] + (
                    n_tokens or last_piece_tokens[prev_end]
                )
        return counts[n_chars - 1]

    def counts(self, chunks: pa.Array) -> pa.Array:
        """Return the token count of each chunk."""
        self._admit(set(str(utf8_bytes(chunks)[0], "utf-8")))
        batches = (
            chunks[rows].to_numpy(zero_copy_only=False)
            for rows in iter_batch_slices(chunks)
        )
        return pa.array(
            [self._count(chunk) for batch in batches for chunk in batch], pa.int64()
        )


def _load_model(model: bytes) -> tuple[SentencePieceProcessor, UnigramCounter]:
    processor = SentencePieceProcessor(model_proto=model)
    ids = range(processor.get_piece_size())
    reserved_checks = (
        processor.is_unknown,
        processor.is_control,
        processor.is_unused,
        processor.is_byte,
    )
    scores = {
        processor.id_to_piece(i): processor.get_score(i)
        for i in ids
        if not any(check(i) for check in reserved_checks)
    }
    return processor, UnigramCounter(
        scores, byte_fallback=any(map(processor.is_byte, ids))
    )


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for every row, using a SentencePiece model's pieces, scores and normalizer.

    The vocabulary is always applied as a unigram model, so counts for a BPE-trained model differ slightly from true
    BPE segmentation. BOS and EOS tokens are not counted, so a null or empty text has 0 tokens. Null and duplicate
    ids are preserved. No shuffle is required.
    """
    get_tokenizer = cache_per_worker(
        documents.sparkSession, _load_model, Path(model_file).read_bytes()
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, counter = get_tokenizer()

        def normalize(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = pa.array(
                [processor.normalize(text) for text in batch["text"].to_pylist()],
                pa.string(),
            )
            return pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

        for batch, counts, offsets in map_chunks(
            map(normalize, iter_text_batches(batches)), counter.cuts, counter.counts
        ):
            n_tokens = np.diff(lengths_to_offsets(counts.to_numpy())[offsets])
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": n_tokens})

    texts = documents.select(col("doc_id").cast("long"), clean_text().alias("text"))
    return texts.mapInArrow(count_partition, "doc_id bigint, n_tokens bigint")
