"""Packing of tokenised documents into fixed training windows by sum of squares.

A document's full windows are cut off first. Its rest goes to the fill level
that keeps the squared counts of partly filled windows smallest, so windows
stay spread over levels that later documents can complete. Each task packs
the rows it reads; what is still open at its end is cut up to fill whole
windows, and the last one into lengths that are powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscope.llm.tokens import SPLIT_PATTERN, read_vocabulary

# Token that ends every document.
END_ID = 0
_BATCH = 2048

@lru_cache(1)
def whole_tokenizer(definition: str):
    """The tokenizer that a ``.json`` file's text defines."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


Piece = tuple[int | None, int, np.ndarray, int]  # document, start in it, ids, its length


class WindowPacker:
    """Open windows by fill level; ``add`` and ``close`` yield finished windows as lists of pieces."""

    def __init__(self, length: int):
        self.length = length
        self.counts = np.zeros(length + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(length)]

    def best_level(self, size: int) -> int:
        """The fill level (0: a new window) whose choice leaves the smallest sum of squared counts."""
        n = self.counts
        last = self.length - size
        change = 2 * (n[size:size + last + 1] - n[:last + 1]) + 2
        change[0] = 2 * n[size] + 1
        change[last] = 1 - 2 * n[last]
        change[1:][n[1:last + 1] == 0] = np.iinfo(np.int64).max
        return int(np.argmin(change))

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        full = len(ids) - len(ids) % self.length
        for start in range(0, full, self.length):
            yield [(doc_id, start, ids[start:start + self.length], len(ids))]
        if full < len(ids):
            piece = (doc_id, full, ids[full:].copy(), len(ids))
            size = len(ids) - full
            level = self.best_level(size)
            window = []
            if level:
                window = self.open[level].pop()
                self.counts[level] -= 1
            window.append(piece)
            if level + size == self.length:
                yield window
            else:
                self.open[level + size].append(window)
                self.counts[level + size] += 1

    def close(self) -> Iterator[list[Piece]]:
        """Refill the open windows from the emptiest on, leaving no padding."""
        rest = [piece for level in self.open for window in level for piece in window]
        left = sum(len(p[2]) for p in rest)
        window, room = [], 0
        for doc_id, start, ids, total in rest:
            while len(ids):
                if not room:
                    room = self.length if left >= self.length else 1 << (left.bit_length() - 1)
                    left -= room
                window.append((doc_id, start, ids[:room], total))
                taken = min(room, len(ids))
                ids, start, room = ids[taken:], start + taken, room - taken
                if not room:
                    yield window
                    window = []


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024) -> DataFrame:
    """The pieces of all documents: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset``, ``ids``.

    ``tokenizer`` is a byte-level BPE ``.json`` file; special tokens written in
    a text are read as such. Every document ends with one more token of id 0,
    so a null or empty text is that token alone. ``ids`` are little-endian
    unsigned 32-bit integers; a sequence's pieces lie in ``offset`` order
    without gaps. Repeated rows and rows without an id are packed like others;
    other columns are ignored. ``length`` must be a power of two.
    """
    if length & (length - 1) or length < 2:
        raise ValueError(f"length must be a power of two, not {length}")
    vocabulary = docs.sparkSession.sparkContext.broadcast((*read_vocabulary(tokenizer), Path(tokenizer).read_text(encoding="utf-8")))

    def run(batches):
        import tiktoken

        ranks, special, definition = vocabulary.value
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        packer = WindowPacker(length)
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        sequence = TaskContext.get().partitionId() << 40
        rows = []

        def encode(text):
            try:
                return encoding.encode(text, allowed_special="all")
            except ValueError:  # a run of blanks too long for the fast encoder's pattern
                return whole_tokenizer(definition).encode(text, add_special_tokens=False).ids

        def windows():
            for batch in batches:
                for doc_id, text in zip(batch.column(0), batch.column(1)):
                    ids = encode(text.as_py() or "")
                    yield from packer.add(doc_id.as_py(), np.array([*ids, END_ID], "<u4"))
            yield from packer.close()

        def batch():
            return pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in list(zip(*rows))[:6]),
                                               pa.array([r[6] for r in rows], pa.binary())], names=names)

        for window in windows():
            offset = 0
            for doc_id, start, ids, total in window:
                rows.append((doc_id, start, len(ids), total, sequence, offset, ids.tobytes()))
                offset += len(ids)
            sequence += 1
            if len(rows) >= _BATCH:
                yield batch()
                rows.clear()
        if rows:
            yield batch()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
