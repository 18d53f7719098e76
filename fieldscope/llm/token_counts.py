"""Exact token counts of a byte-level BPE tokenizer by a finite-state transducer.

Merging is compiled into a deterministic transducer that reads bytes: each
transition carries the change in the number of tokens of the text read so
far. States are compiled when first reached. Text is read in the chunks that
the tokenizer's split pattern makes; every chunk begins in the start state, so
the chunks' maps compose by adding their counts.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscope.llm.tokens import SPLIT_PATTERN, read_vocabulary

# Compiled transitions and counted chunks held by a task before it starts afresh.
HELD = 400_000


class CountingTransducer:
    """Counts the BPE tokens of one chunk of bytes.

    A state lists where the next token may have begun: the byte trie's node
    since then, the last token before it, and the token count there relative
    to now. Of the tokens that end at a byte exactly one fits the token before
    it, because an encoding is right when each neighbouring pair is.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.trie: list[dict[int, int]] = [{}]
        self.token_at: list[bytes | None] = [None]
        for token in ranks:
            node = 0
            for byte in token:
                if byte not in self.trie[node]:
                    self.trie[node][byte] = len(self.trie)
                    self.trie.append({})
                    self.token_at.append(None)
                node = self.trie[node][byte]
            self.token_at[node] = token
        self.fits_cache: dict[tuple[bytes, bytes], bool] = {}
        self.reset()

    def reset(self) -> None:
        self.states = [((0, b"", 0),)]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, int]] = {}

    def fits(self, left: bytes, right: bytes) -> bool:
        """Whether merging the bytes of both tokens together gives the two tokens again."""
        key = (left, right)
        if key not in self.fits_cache:
            if len(self.fits_cache) > HELD:
                self.fits_cache.clear()
            parts = [bytes([b]) for b in left + right]
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, len(self.ranks) + 1), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank > len(self.ranks):
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.fits_cache[key] = parts == [left, right]
        return self.fits_cache[key]

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """The next state and the change in the token count."""
        grown = [(self.trie[node][byte], before, count) for node, before, count in self.states[state] if byte in self.trie[node]]
        last, change = next((self.token_at[node], count + 1) for node, before, count in grown
                            if self.token_at[node] and (not before or self.fits(before, self.token_at[node])))
        following = (*((node, before, count - change) for node, before, count in grown if self.trie[node]), (0, last, 0))
        number = self.numbers.setdefault(following, len(self.states))
        if number == len(self.states):
            self.states.append(following)
        self.moves[state << 8 | byte] = number, change
        return number, change

    def count(self, chunk: bytes) -> int:
        if len(self.moves) > HELD:
            self.reset()
        state = total = 0
        moves = self.moves
        for byte in chunk:
            state, change = moves.get(state << 8 | byte) or self.compile(state, byte)
            total += change
        return total


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row, as the tokenizer file's own library counts.

    Special tokens written in a text count as one token each. A null or empty
    text has no tokens. Repeated rows and rows without an id are counted like
    others; other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))

    def run(batches):
        import regex

        ranks, special = vocabulary.value
        transducer = CountingTransducer(ranks)
        chunks = regex.compile(SPLIT_PATTERN)
        breaks = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        known: dict[str, int] = {}

        def tokens(text: str) -> int:
            total = 0
            for chunk, n in Counter(chunks.findall(text)).items():
                if (own := known.get(chunk)) is None:
                    if len(known) > HELD:
                        known.clear()
                    own = transducer.count(chunk.encode())
                    if len(chunk) < 64:
                        known[chunk] = own
                total += n * own
            return total

        for batch in batches:
            texts = [x or "" for x in batch.column(1).to_pylist()]
            parts = [breaks.split(x) for x in texts]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(x.encode()) for x in texts], pa.int64()),
                pa.array([sum(map(tokens, p)) + len(p) - 1 for p in parts], pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long")
