"""Removal of benchmark passages from documents by a suffix automaton.

All benchmark items go into one generalised suffix automaton over words. Each
document streams through it, which gives the longest item passage ending at
every word; passages of ``window`` words or more, or whole shorter items, are
contamination.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldscope.functions.storage import read_file
from fieldscope.llm.words import WordHasher, class_table, split_words, text_blocks
from fieldscope.session import new_work_dir, stage_table
from fieldscope.sinks.files import write_files

# ASCII characters outside words; all others, digits and letters are inside.
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
# Characters of the items held in one automaton; more items take further passes over the documents.
BLOCK_CHARS = 600_000


class SuffixAutomaton:
    """All word sequences of the added items, with the items in which each matching passage lies."""

    def __init__(self, items: list[tuple[str | None, list[int]]], window: int):
        self.window = window
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.anchored: dict[int, set[str]] = {}
        shorts: dict[int, dict[int, set[str]]] = {}
        for name, words in items:
            named = {name} - {None}
            state = length = 0
            for word in words:
                state, length = self.step(state, length, word)
                if length >= window:
                    self.anchored.setdefault(self.window_state(state), set()).update(named)
            if 0 < len(words) < window:
                while self.lengths[self.links[state]] >= len(words):
                    state = self.links[state]
                shorts.setdefault(state, {}).setdefault(len(words), set()).update(named)
        self.shorts = shorts
        self.shortest = min((min(len(w), window) for _, w in items if w), default=window)

    def _extend(self, last: int, word: int) -> int:
        moves, links, lengths = self.moves, self.links, self.lengths

        def clone(state: int, target: int) -> int:
            moves.append(dict(moves[target]))
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            links[target] = copy = len(moves) - 1
            while state >= 0 and moves[state].get(word) == target:
                moves[state][word] = copy
                state = links[state]
            return copy

        if word in moves[last]:
            target = moves[last][word]
            return target if lengths[target] == lengths[last] + 1 else clone(last, target)
        moves.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        new = len(moves) - 1
        while last >= 0 and word not in moves[last]:
            moves[last][word] = new
            last = links[last]
        if last >= 0:
            target = moves[last][word]
            links[new] = target if lengths[target] == lengths[last] + 1 else clone(last, target)
        return new

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """The longest item passage that ends at ``word``, given the one before it."""
        while state and word not in self.moves[state]:
            state = self.links[state]
            length = self.lengths[state]
        if word in self.moves[state]:
            return self.moves[state][word], length + 1
        return 0, 0

    def window_state(self, state: int) -> int:
        """The state of a passage's last ``window`` words."""
        while self.lengths[self.links[state]] >= self.window:
            state = self.links[state]
        return state

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int, set[str]]]:
        """First word, end and items of each passage found; passages may overlap."""
        state = length = 0
        for at, word in enumerate(words, 1):
            state, length = self.step(state, length, word)
            if length >= self.window:
                yield at - length, at, self.anchored[self.window_state(state)]
            below = state if self.shorts else 0
            while below:
                for size, items in self.shorts.get(below, {}).items():
                    if size <= length:
                        yield at - size, at, items
                below = self.links[below]


def store_automata(benchmark: DataFrame, window: int, block_chars: int = BLOCK_CHARS) -> list[str]:
    """Automata over all items in the shared folder, each with the word hashes it numbers; returns their files.

    Items are dealt into blocks of about ``block_chars`` characters, and a task
    builds each block's automaton, so neither the driver nor a broadcast holds them.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("name"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    n_blocks = math.ceil(size / block_chars)

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        hasher, in_word, held = WordHasher(), class_table(SEPARATORS), []
        for name, text in zip(rows["name"], rows["text"]):
            data = np.frombuffer(text.encode(), np.uint8)
            starts, ends, _ = split_words(data, np.array([0, len(data)]), in_word)
            if len(starts):
                held.append((name, hasher(data, starts, ends)))
        vocabulary = np.unique(np.concatenate([w for _, w in held] or [np.empty(0, np.uint64)]))
        automaton = SuffixAutomaton([(n, np.searchsorted(vocabulary, w).tolist()) for n, w in held], window)
        return pd.DataFrame({"path": [str(rows["block"].iloc[0])], "content": [pickle.dumps((vocabulary, vars(automaton)))]})

    if not n_blocks:
        return []
    folder = new_work_dir(benchmark.sparkSession, "automata")
    blocks = items.withColumn("block", F.pmod(F.xxhash64("name", "text"), F.lit(n_blocks))).groupBy("block")
    built = stage_table(blocks.applyInPandas(build, "path string, content binary"), "automata")
    write_files(built, folder)
    return [f"{folder}/{r.path}" for r in built.select("path").collect()]


@lru_cache(1)
def load_automaton(path: str) -> tuple[np.ndarray, SuffixAutomaton]:
    """A stored automaton with its word hashes; a worker keeps the last one for its next tasks."""
    vocabulary, state = pickle.loads(read_file(path))
    automaton = SuffixAutomaton([], 1)
    vars(automaton).update(state)
    return vocabulary, automaton


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id``, ``text``, ``n_words``, ``n_hit``, ``items`` and ``spans`` of every row of ``docs``.

    ``spans`` are the merged byte ranges ``start``, ``end`` (exclusive, in
    UTF-8) of benchmark passages, ``items`` the sorted ids, as text, of the
    items they hold, ``n_hit`` the words inside. A null or empty text has no
    words, and items without words match nothing. Passages of items without an
    id count as all others, only ``items`` cannot name them. Repeated rows each
    get their own result.
    """
    schema = "row struct<doc_id: bigint, text: string>, n_words long, items array<string>, hits array<long>"
    found = docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).alias("row"),
                        F.lit(0).cast("long").alias("n_words"), F.array().cast("array<string>").alias("items"),
                        F.array().cast("array<long>").alias("hits"))

    def scan(path):
        def run(batches):
            vocabulary, automaton = load_automaton(path) if path else (np.empty(0, np.uint64), SuffixAutomaton([], window))
            hasher, in_word = WordHasher(), class_table(SEPARATORS)
            flat = (b.append_column("text", b.column(0).field("text")) for b in batches)
            for rows, data, bounds in text_blocks(flat):
                starts, ends, firsts = split_words(data, bounds, in_word)
                words = hasher(data, starts, ends)
                number = np.searchsorted(vocabulary, words)
                known = np.zeros(len(words) + 1, bool)
                if len(vocabulary):
                    number[number == len(vocabulary)] = 0
                    known[:-1] = vocabulary[number] == words
                # Only runs of item words can hold a passage.
                opens, closes = known[:-1].copy(), known[:-1].copy()
                opens[1:] &= ~known[:-2]
                closes &= ~known[1:]
                edge = firsts[1:-1][(firsts[1:-1] > 0) & (firsts[1:-1] < len(words))]
                opens[edge] = known[edge]
                closes[edge - 1] = known[edge - 1]
                runs, stops = np.flatnonzero(opens), np.flatnonzero(closes) + 1
                long = stops - runs >= automaton.shortest
                items, hits = rows.column(2).to_pylist(), rows.column(3).to_pylist()
                owners = np.searchsorted(firsts, runs[long], side="right") - 1
                for a, b, doc in zip(runs[long], stops[long], owners):
                    for start, end, names in automaton.matches(number[a:b].tolist()):
                        items[doc] = {*items[doc], *names}
                        first = int(a + start - firsts[doc])
                        last = int(a + end - firsts[doc])
                        if hits[doc] and hits[doc][-2] <= first <= hits[doc][-1]:
                            hits[doc][-1] = max(last, hits[doc][-1])
                        else:
                            hits[doc] += [first, last]
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), pa.array(np.diff(firsts), pa.int64()),
                    pa.array([sorted(x) for x in items], pa.list_(pa.string())), pa.array(hits, pa.list_(pa.int64()))],
                    names=["row", "n_words", "items", "hits"])

        return run

    for path in store_automata(benchmark, window) or [None]:
        found = found.mapInArrow(scan(path), schema)

    def place(batches):
        in_word = class_table(SEPARATORS)
        flat = (b.append_column("text", b.column(0).field("text")) for b in batches)
        for rows, data, bounds in text_blocks(flat):
            counts, spans = [], []
            for i, hits in enumerate(rows.column(3).to_pylist()):
                merged: list[list[int]] = []
                for a, b in sorted(zip(hits[::2], hits[1::2])):
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(b, merged[-1][1])
                    else:
                        merged.append([a, b])
                counts.append(sum(b - a for a, b in merged))
                if merged:
                    own = data[bounds[i]:bounds[i + 1]]
                    starts, ends, _ = split_words(own, np.array([0, len(own)]), in_word)
                    merged = [{"start": int(starts[a]), "end": int(ends[b - 1])} for a, b in merged]
                spans.append(merged)
            row = rows.column(0)
            yield pa.RecordBatch.from_arrays([
                row.field("doc_id"), row.field("text"), rows.column(1), pa.array(counts, pa.int64()), rows.column(2),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["doc_id", "text", "n_words", "n_hit", "items", "spans"])

    return found.mapInArrow(place, "doc_id long, text string, n_words long, n_hit long, items array<string>, "
                                   "spans array<struct<start: bigint, end: bigint>>")


def is_contaminated(percent: int = 5) -> Column:
    """Whether benchmark passages cover ``percent`` or more of a document's words."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """``docs`` without contaminated rows, and without the benchmark passages that the others hold.

    Rows without passages come back unchanged. Columns other than ``text``
    pass through; ``text`` is cut where passages were, to the byte.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, ranges in zip(texts, spans):
            if text is not None and ranges is not None and len(ranges):
                raw, at, kept = text.encode(), 0, []
                for r in ranges:
                    kept.append(raw[at:r["start"]])
                    at = r["end"]
                text = b"".join([*kept, raw[at:]]).decode()
            out.append(text)
        return pd.Series(out, dtype=object)

    hit = (find_passages(docs, benchmark, window).where("n_hit > 0")
           .select("doc_id", F.xxhash64("text").alias("text_hash"), is_contaminated(percent).alias("bad"), "spans")
           .dropDuplicates(["doc_id", "text_hash"]).alias("hit"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.xxhash64(F.col("text").cast("string")).alias("text_hash")).alias("own")
    same = F.col("own.doc_id").eqNullSafe(F.col("hit.doc_id")) & (F.col("own.text_hash") == F.col("hit.text_hash"))
    kept = rows.join(hit, same, "left").where(~F.coalesce("bad", F.lit(False)))
    text = F.col("row")["text"]
    clean = F.when(F.size("spans") > 0, cut(text.cast("string"), F.col("spans"))).otherwise(text)
    return kept.select(*[(clean if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])
