"""Training sequences of a fixed capacity, packed by reciprocal-capacity (harmonic) classes.

Class k holds pieces of a length above capacity / (k + 1) and up to capacity / k; k of them make a sequence. A task
needs no knowledge of other tasks for that. Documents may be cut, so most pieces are made to fill their class's share
exactly, and only the short last piece of a document leaves a little room.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.tokens import tokenizer_path, word_encoder
from carepulse.llm.words import pieces
from carepulse.sources.tables import read_table

CAPACITY = 4096
END_OF_DOCUMENT = 2
#: Pieces shorter than capacity / LARGEST_EXACT aren't cut any further.
LARGEST_EXACT = 16
COLUMNS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def cut_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of a document's pieces: full sequences, then halves, thirds and so on, then what is left."""
    lengths = [capacity] * (tokens // capacity)
    left = tokens % capacity
    while left * LARGEST_EXACT >= capacity:
        share = capacity // -(-capacity // left)
        lengths.append(share)
        left -= share
    return lengths + [left] * (left > 0)


class HarmonicPacker:
    """Places pieces one by one; rows are (doc_id, start, length, crc, tokens of the document, sequence, offset)."""

    def __init__(self, first_sequence: int, capacity: int = CAPACITY):
        self.capacity, self.sequence, self.rows = capacity, first_sequence, []
        self.open: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, tokens in pieces:
            self.rows.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), tokens, self.sequence, offset))
            offset += len(ids) // 4
        self.sequence += 1

    def add(self, doc_id: int, ids: bytes) -> None:
        """Cut a document, given as 32-bit ids, and close each class's sequence that is complete."""
        start, tokens = 0, len(ids) // 4
        for length in cut_lengths(tokens, self.capacity):
            kind = self.capacity // length
            pieces = self.open.setdefault(kind, [])
            pieces.append((doc_id, start, ids[4 * start : 4 * (start + length)], tokens))
            start += length
            if len(pieces) == kind:
                self._close(self.open.pop(kind))

    def finish(self) -> None:
        """String the pieces of incomplete classes together; the last sequences have powers of two as lengths."""
        pieces = [piece for kind in sorted(self.open) for piece in self.open[kind]]
        self.open = {}
        left = sum(len(ids) for _, _, ids, _ in pieces) // 4
        while left:
            room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            left -= room
            chosen = []
            while room:
                doc_id, start, ids, tokens = pieces.pop(0)
                if len(ids) > 4 * room:
                    pieces.insert(0, (doc_id, start + room, ids[4 * room :], tokens))
                    ids = ids[: 4 * room]
                chosen.append((doc_id, start, ids, tokens))
                room -= len(ids) // 4
            self._close(chosen)

    def taken(self) -> pa.RecordBatch:
        """The rows placed since the last call."""
        rows, self.rows = self.rows, []
        names = [x.split()[0] for x in COLUMNS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)] or [pa.array([], pa.int64())] * len(names), names)


def packed_sequences(docs: DataFrame, tokenizer: str, end: int = END_OF_DOCUMENT, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents of (doc_id, text) with their place in sequences of at most `capacity` tokens.

    Every document ends with the id `end`, so one that is null or empty is a piece of one token. Each id lies in one
    piece, pieces follow each other in a sequence without gaps, and repeated rows are packed as often as they occur. A
    row without doc_id is packed like any other. Tasks pack on their own, without a shuffle, and number their
    sequences in a range of their own; a repeated task gives the same rows again.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        packer = HarmonicPacker(TaskContext.get().partitionId() << 40, capacity)
        last = end.to_bytes(4, "little")
        for batch in pieces(batches):
            for doc_id, text in zip(*[x.to_pylist() for x in batch.columns]):
                packer.add(doc_id, encoder.encode(text) + last)
            yield packer.taken()
        packer.finish()
        yield packer.taken()

    columns = [F.col("doc_id").cast("long"), F.col("text").cast("string")]
    return docs.select(*columns).mapInArrow(pack, COLUMNS)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table packed into training sequences of 4096 tokens."""
    return packed_sequences(read_table(spark, folder, "documents"), tokenizer_path())
