"""Pack documents into fixed-length training sequences with the sum-of-squares bin packing algorithm.

See Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the Sum-of-Squares Algorithm for Bin Packing" (2006). Keeping
few windows (bins) at any one fill level leaves many different gap sizes available, so most windows are eventually
filled exactly. The algorithm is online, so each partition is packed as it is read and tokens are never shuffled.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    monotonically_increasing_id,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from outskirts.llm.encoding import broadcast_encoder
from outskirts.llm.tasks import clean_text
from outskirts.validation import require_integer

ID_BYTES = 4
# To bound memory, a task flushes its open windows once their total capacity reaches this many tokens.
OPEN_TOKENS = 1 << 24
_BATCH_TOKENS = 1 << 20
_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema([("pieces", pa.list_(_PIECE_TYPE)), ("ids", pa.binary())])


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, start: int, stop: int) -> "Piece":
        """Return the slice of this piece from token ``start`` up to, but excluding, ``stop``."""
        ids = self.ids[start * ID_BYTES : stop * ID_BYTES]
        return Piece(
            self.doc_id, self.start + start, len(ids) // ID_BYTES, self.doc_tokens, ids
        )


class OpenWindows:
    """Partially filled windows. ``levels`` counts the windows at each fill level."""

    def __init__(self, capacity: int):
        self.capacity, self.count = capacity, 0
        self.levels = np.zeros(capacity + 1, np.int64)
        self._at_level: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the fill level that minimizes the sum of squared counts (0 is a new window). Ties go to the fullest."""
        if length == self.capacity:
            return 0
        source_counts = self.levels[: self.capacity - length + 1]
        source_delta = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        target_delta = 2 * self.levels[length:] + 1
        source_delta[0] = target_delta[-1] = 0
        return (
            self.capacity - length - int(np.argmin((source_delta + target_delta)[::-1]))
        )

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece to the best window, and return that window if it is now full."""
        level = self.best_level(piece.length)
        window = self._take(level) if level else []
        window.append(piece)
        level += piece.length
        if level == self.capacity:
            return window
        self._at_level[level].append(window)
        self.levels[level] += 1
        self.count += 1
        return None

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        self.count -= 1
        return self._at_level[level].pop()

    def close(self, min_gap: int) -> Iterator[list[Piece]]:
        """Flush all open windows, splitting the emptiest to fill gaps of at least ``min_gap`` in the others."""
        levels = np.repeat(np.arange(self.capacity + 1), self.levels).tolist()
        windows = deque(self._take(level) for level in levels)
        while windows:
            window = windows.pop()
            gap = self.capacity - sum(piece.length for piece in window)
            while windows and gap >= min_gap:
                piece = windows[0].pop()
                window.append(piece.part(0, gap))
                if piece.length > gap:
                    windows[0].append(piece.part(gap, piece.length))
                elif not windows[0]:
                    windows.popleft()
                gap -= window[-1].length
            yield window


def pack_windows(
    documents: Iterable[Piece], capacity: int, min_gap: int
) -> Iterator[list[Piece]]:
    """Pack a stream of whole documents into windows, yielding each window as soon as it is complete."""
    windows = OpenWindows(capacity)
    for document in documents:
        for start in range(0, document.length, capacity):
            if full_window := windows.place(document.part(start, start + capacity)):
                yield full_window
        if windows.count * capacity >= OPEN_TOKENS:
            yield from windows.close(min_gap)
    yield from windows.close(min_gap)


def _build_sequence_batch(windows: list[list[Piece]]) -> pa.RecordBatch:
    def build_metadata(window: list[Piece]) -> list[tuple]:
        offsets = accumulate((piece.length for piece in window), initial=0)
        return [(*piece[:-1], offset) for piece, offset in zip(window, offsets)]

    ids = [b"".join(piece.ids for piece in window) for window in windows]
    return pa.record_batch(
        [list(map(build_metadata, windows)), ids], schema=_SEQUENCE_SCHEMA
    )


def pack_sequences(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    length: int = 1024,
    min_gap: int = 8,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``length`` tokens.

    Each output row has a unique ``sequence_id``, its ``pieces``, and its unpadded token ``ids`` as little-endian
    unsigned 32-bit integers. Every document is terminated with ``end_id``, so a null or empty text yields one token.
    Each input row counts as a document, even if its ``doc_id`` is null or duplicated.

    A long document fills whole sequences, and its remainder is packed like a short document. Documents are otherwise
    split only to fill gaps of at least ``min_gap`` when open windows are flushed, such as at the end of a partition.
    Set ``min_gap=length`` to disable those splits.
    """
    require_integer("end_id", end_id, at_least=0)
    require_integer("length", length, at_least=1)
    require_integer("min_gap", min_gap, at_least=1)
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_file)

    def tokenize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch, ids, offsets in get_encoder().encode(batches, end_id):
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), np.split(ids.astype("<u4"), offsets[1:-1])
            ):
                yield Piece(
                    doc_id, 0, len(token_ids), len(token_ids), token_ids.tobytes()
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = pack_windows(tokenize_documents(batches), length, min_gap)
        while chunk := list(islice(windows, 1 + _BATCH_TOKENS // length)):
            yield _build_sequence_batch(chunk)

    texts = documents.select(col("doc_id").cast("long"), clean_text().alias("text"))
    # Sort by hash: task retries must be deterministic, and the algorithm packs best when lengths are in random order.
    sorted_texts = texts.sortWithinPartitions(xxhash64("doc_id", "text"))
    sequences = sorted_texts.mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA)
    )
    return sequences.select(
        monotonically_increasing_id().alias("sequence_id"), "pieces", "ids"
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece.

    The columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids``.
    """
    token_ids = substring(
        "ids",
        (col("offset") * ID_BYTES + 1).cast("int"),
        (col("length") * ID_BYTES).cast("int"),
    )
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        token_ids.alias("ids"),
    )
