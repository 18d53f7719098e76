"""Word splitting and hashing over whole Arrow text columns with NumPy.

Texts are handled as UTF-8 bytes, so every word character class here is one
that bytes can state: all bytes of a multi-byte character are on the same
side. A-Z is folded to a-z while hashing; nothing else is changed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# ASCII white space that separates words: space and tab to carriage return.
SPACES = b" \t\n\v\f\r"
BLOCK_BYTES = 2 << 20
_SPAN = 1 << 18


def class_table(separators: bytes) -> np.ndarray:
    """A 256-entry table that is true for bytes belonging to words."""
    table = np.ones(256, bool)
    table[np.frombuffer(separators, np.uint8)] = False
    return table


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into blocks of whole texts of about ``max_bytes``.

    Yields the rows, their UTF-8 bytes and the row bounds in them. A longer
    text makes a block of its own; null texts count as empty.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
        if not len(texts):
            continue
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
        row = 0
        while row < len(texts):
            end = int(np.searchsorted(bounds, bounds[row] + max_bytes, side="right")) - 1
            end = min(max(end, row + 1), len(texts))
            yield (batch.slice(row, end - row), raw[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
            row = end


def split_words(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and each text's first word (one more entry ends the last)."""
    inside = in_word[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    full = np.flatnonzero(np.diff(bounds))
    opens[bounds[full]] = inside[bounds[full]]
    closes[bounds[full + 1] - 1] = inside[bounds[full + 1] - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """64-bit hashes of byte spans, with A-Z folded to a-z.

    The hash of a span is a polynomial in its bytes' random values, read off
    running sums, so the cost is a few array passes whatever the word lengths.
    """

    def __init__(self) -> None:
        values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        values[65:91] = values[97:123]
        self.values = values
        self._grow(2 * _SPAN)

    def _grow(self, n: int) -> None:
        base = 0xD6E8FEB86659FD93
        self.powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, base, np.uint64)])
        self.inverse = np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, pow(base, -1, 1 << 64), np.uint64)])

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out = np.empty(len(starts), np.uint64)
        i = 0
        while i < len(starts):
            low = starts[i]
            j = max(int(np.searchsorted(starts, low + _SPAN)), i + 1)
            high = ends[j - 1]
            if high - low >= len(self.powers):
                self._grow(int(high - low))
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(self.values[data[low:high]] * self.powers[:high - low], out=sums[1:])
            at = starts[i:j] - low
            out[i:j] = (sums[ends[i:j] - low] - sums[at]) * self.inverse[at]
            i = j
        return mix(out)


def shingle_sets(words: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``width`` words as sorted hashes, and the bounds of each set.

    A text of fewer words has one shingle, its whole word sequence; a text without words has none.
    """
    scale = mix(np.arange(1, width + 1, dtype=np.uint64))
    scale |= np.uint64(1)
    counts = np.diff(firsts)
    rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        rolled += words[k:k + len(rolled)] * scale[k]
    rolled = mix(rolled)
    sizes = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    bounds = np.r_[0, np.cumsum(sizes)]
    values = np.empty(bounds[-1], np.uint64)
    for i in range(len(counts)):
        first, n = firsts[i], counts[i]
        if n >= width:
            values[bounds[i]:bounds[i + 1]] = np.sort(rolled[first:first + n - width + 1])
        elif n:
            values[bounds[i]] = mix((words[first:first + n] * scale[:n]).sum(keepdims=True) + np.uint64(n))[0]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][sizes > 0]] = True
    return values[new], np.r_[0, np.cumsum(new)][bounds]
