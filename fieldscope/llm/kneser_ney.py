"""Interpolated modified Kneser-Ney scoring of texts with corpus-sized count tables.

The model sees two words back. Word triples are counted in Spark; shorter
sequences count by how many different words they follow. All counts are stored
as sorted arrays in the shared folder, one file per range of keys; tasks map
those files into memory, so a task holds only the pages it reads and the model
may outgrow any machine's memory. Pairs and triples are told apart by over 40
bits of their hashes: one lookup in some hundred million finds a wrong count.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscope.llm.words import SPACES, WordHasher, class_table, mix, split_words, text_blocks
from fieldscope.session import new_work_dir

# Stands for the end of a text, which is also what comes before its first word.
END = np.uint64(0x5EED)
_FLUSH = 2_000_000


def mounted_dir(spark) -> str:
    """A fresh folder in the shared folder, as a path that every machine has mounted."""
    url = urlparse(new_work_dir(spark, "word-model"))
    if url.scheme not in ("", "file"):
        raise ValueError(f"the model's arrays are mapped into memory, so spark.checkpoint.dir must be a mounted folder, not {url.scheme}://")
    os.makedirs(url.path, exist_ok=True)
    return url.path


def save(folder: str, name: str, values: np.ndarray) -> None:
    """Store an array so that a repeated or second attempt of a task leaves one whole file."""
    own = os.path.join(folder, f".{name}-{TaskContext.get().taskAttemptId()}.npy")
    np.save(own, values)
    os.replace(own, os.path.join(folder, f"{name}.npy"))


def narrow(values: np.ndarray) -> np.ndarray:
    """Whole numbers from 0 in the smallest type that holds them all."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def load(folder: str, name: str) -> np.ndarray:
    return np.load(os.path.join(folder, f"{name}.npy"), mmap_mode="r")


def token_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Per block of texts: its rows, the token hashes with one END after each text, and the texts' bounds in them."""
    hasher, in_word = WordHasher(), class_table(SPACES)
    for rows, data, bounds in text_blocks(batches):
        starts, ends, firsts = split_words(data, bounds, in_word)
        yield rows, np.insert(hasher(data, starts, ends), firsts[1:], END), firsts + np.arange(len(firsts))


def squeezed(values: np.ndarray, ascending: bool) -> bytes:
    """An array in few bytes: only its steps where it ascends, and equal places of the values' bytes side by side."""
    if ascending:
        values = np.r_[values[:1], np.diff(values)]
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True)


def restored(data: bytes, n: int, kind: type, ascending: bool) -> np.ndarray:
    places = np.frombuffer(pa.decompress(data, n * np.dtype(kind).itemsize, "zstd"), np.uint8).reshape(-1, n)
    values = np.ascontiguousarray(places.T).view(kind).ravel()
    return np.cumsum(values, dtype=kind) if ascending else values


def dealt(part: np.ndarray, n_parts: int, keys: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One packed row per part of rows sorted by part and, within each, by ``keys``."""
    cuts = np.searchsorted(part, np.arange(n_parts + 1))
    own = np.flatnonzero(np.diff(cuts))
    packed = [pa.array([squeezed(x[cuts[p]:cuts[p + 1]], x is keys) for p in own], pa.binary()) for x in (keys, *columns)]
    return pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), pa.array(np.diff(cuts)[own], pa.int32()), *packed],
                                      names=["part", "n", "keys", "counts", "words"][:2 + len(packed)])


def gathered(batches: Iterator[pa.RecordBatch], *kinds: type) -> list[np.ndarray]:
    """The columns of everything dealt to this task, of the given types."""
    columns = [[np.empty(0, kind)] for kind in kinds]
    for batch in batches:
        for k, kind in enumerate(kinds):
            columns[k] += [restored(x.as_buffer(), n.as_py(), kind, k == 0) for n, x in zip(batch.column(1), batch.column(k + 2))]
    return [np.concatenate(x) for x in columns]


def totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's counts."""
    if not len(keys):
        return keys, np.empty(0, np.int64)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    at = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[at], np.add.reduceat(counts, at, dtype=np.int64)


def pasts(numbers: np.ndarray, bounds: np.ndarray, end: int) -> np.ndarray:
    """The two word numbers before each token in one value; before a text there are only ends."""
    before = np.r_[end, numbers[:-1]]
    before[bounds[:-1]] = end
    earlier = np.r_[end, before[:-1]]
    earlier[bounds[:-1]] = end
    return earlier.astype(np.uint64) << np.uint64(32) | before.astype(np.uint64)


def triple_keys(past: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    return mix(mix(past) + numbers.astype(np.uint64))


def triple_totals(past: np.ndarray, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct triples in order of their keys: keys, pasts, words and summed counts."""
    keys = triple_keys(past, words)
    order = np.argsort(keys)
    keys = keys[order]
    at = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    sums = np.add.reduceat(counts[order], at, dtype=np.int64) if len(at) else np.empty(0, np.int64)
    return keys[at], past[order[at]], words[order[at]], sums


def save_hashes(folder: str, name: str, keys: np.ndarray) -> None:
    """Store sorted, evenly spread keys: where each range of them starts, and the next 32 bits of every key."""
    bits = max(len(keys).bit_length() - 4, 1)
    starts = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    save(folder, f"{name}-starts", np.r_[starts, len(keys)].astype(np.min_scalar_type(len(keys))))
    save(folder, name, (keys << np.uint64(bits) >> np.uint64(32)).astype(np.uint32))


def save_values(folder: str, name: str, values: np.ndarray) -> None:
    """Store one byte a value; the few values of 255 and more are listed apart, by place."""
    large = np.flatnonzero(values >= 255)
    save(folder, name, np.minimum(values, 255).astype(np.uint8))
    save(folder, f"{name}-large", np.stack([large, values[large]]).astype(np.int64))


class HashTable:
    """The values of :func:`save_values` by the keys of :func:`save_hashes`."""

    def __init__(self, folder: str, name: str, values: str):
        self.starts, self.rests, self.values, self.large = (load(folder, x) for x in (f"{name}-starts", name, values, f"{values}-large"))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Each key's value, 0 for unknown keys."""
        if not len(self.rests):
            return np.zeros(len(keys), np.int64)
        bits = (len(self.starts) - 1).bit_length() - 1
        own = (keys >> np.uint64(64 - bits)).astype(np.int64)
        rest = (keys << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
        low, end = self.starts[own].astype(np.int64), self.starts[own + 1].astype(np.int64)
        high, last = end, len(self.rests) - 1
        for _ in range(int((end - low).max(initial=0)).bit_length()):
            middle = (low + high) >> 1
            later = (low < high) & (self.rests[np.minimum(middle, last)] < rest)
            low, high = np.where(later, middle + 1, low), np.where(later, high, middle)
        at = np.minimum(low, last)
        found = np.where((low < end) & (self.rests[at] == rest), self.values[at], 0).astype(np.int64)
        large = np.flatnonzero(found == 255)
        found[large] = self.large[1][np.searchsorted(self.large[0], at[large])]
        return found


class WordTable:
    """Numbers words by their place among all sorted word hashes; unknown words get the number of words."""

    def __init__(self, folder: str, starts: list[int]):
        self.starts = starts
        self.parts = [load(folder, f"words-{p}") for p in range(len(starts) - 1)]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        distinct, back = np.unique(hashes, return_inverse=True)
        out = np.full(len(distinct), self.starts[-1], np.int64)
        cuts = np.searchsorted(part_of(distinct, len(self.parts)), np.arange(len(self.parts) + 1))
        for p, table in enumerate(self.parts):
            own = distinct[cuts[p]:cuts[p + 1]]
            if len(own) and len(table):
                at = np.minimum(np.searchsorted(table, own), len(table) - 1)
                out[cuts[p]:cuts[p + 1]] = np.where(table[at] == own, at + self.starts[p], self.starts[-1])
        return out[back]


def part_of(hashes: np.ndarray, n_parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)).astype(np.int64)


def learn(docs: DataFrame) -> dict:
    """Count the texts of ``docs`` and store the model; returns its folder and corpus-wide figures."""
    spark = docs.sparkSession
    folder = mounted_dir(spark)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("text").cast("string"))
    packed = "part int, n int, keys binary, counts binary"

    def summed(blocks):
        """Sum keys over several blocks before they are dealt."""
        held, size = [], 0
        for keys in blocks:
            held.append(np.unique(keys, return_counts=True))
            size += len(held[-1][0])
            if size > _FLUSH:
                keys, counts = totals(*map(np.concatenate, zip(*held)))
                yield dealt(part_of(keys, n_parts), n_parts, keys, counts.astype(np.uint32))
                held, size = [], 0
        if held:
            keys, counts = totals(*map(np.concatenate, zip(*held)))
            yield dealt(part_of(keys, n_parts), n_parts, keys, counts.astype(np.uint32))

    def words(batches):
        yield from summed((tokens for _, tokens, _ in token_hashes(batches)))

    def store_words(batches):
        part = TaskContext.get().partitionId()
        keys, counts = totals(*gathered(batches, np.uint64, np.uint32))
        save(folder, f"words-{part}", keys)
        save(folder, f"counts-{part}", narrow(counts))
        yield pa.RecordBatch.from_pydict({"part": [part], "n": [len(keys)], "total": [int(counts.sum())]})

    found = sorted(texts.mapInArrow(words, packed).repartitionById(n_parts, F.col("part"))
                   .mapInArrow(store_words, "part long, n long, total long").collect())
    starts = np.r_[0, np.cumsum([r["n"] for r in found])].tolist()
    size = starts[-1]
    width = size // n_parts + 1  # words numbered in each part of the pair tables

    def triples(batches):
        table = WordTable(folder, starts)
        end = int(table.numbers(np.array([END]))[0])
        held, n = [], 0

        def summed_triples():
            past, words = map(np.concatenate, zip(*held))
            held.clear()
            _, past, words, counts = triple_totals(past, words, np.ones(len(past), np.uint32))
            order = np.argsort(past)
            part = part_of(mix(past[order]), n_parts).astype(np.min_scalar_type(n_parts))
            own = np.argsort(part, kind="stable")
            order = order[own]
            return dealt(part[own], n_parts, past[order], counts[order].astype(np.uint32), words[order])

        for _, tokens, bounds in token_hashes(batches):
            numbers = table.numbers(tokens)
            held.append((pasts(numbers, bounds, end), numbers.astype(np.uint32)))
            n += len(numbers)
            if n > _FLUSH:
                yield summed_triples()
                n = 0
        if held:
            yield summed_triples()

    def store_triples(batches):
        """All triples of one past meet in one task, which also passes on the pairs they end in."""
        part = TaskContext.get().partitionId()
        past, counts, words = gathered(batches, np.uint64, np.uint32, np.uint32)
        keys, past, words, counts = triple_totals(past, words, counts)
        save_hashes(folder, f"triples-{part}", keys)
        save_values(folder, f"triple-counts-{part}", counts)
        save(folder, f"triple-sizes-{part}", np.bincount(np.minimum(counts, 5), minlength=6)[1:5])
        mixed = mix(mix(past))  # mixed once, the pasts of one part lie close together
        order = np.argsort(mixed)
        mixed, counts = mixed[order], counts[order]
        at = np.flatnonzero(np.r_[True, mixed[1:] != mixed[:-1]][:len(mixed)])
        kinds = np.zeros((4, len(at)), np.int64)
        if len(at):
            kinds[:] = [np.add.reduceat(x, at, dtype=np.int64) for x in (counts, counts == 1, counts == 2, counts > 2)]
        # Few different columns of counts occur, so each past stores the number of its own, the most frequent first; 0 is for unknown pasts.
        name = np.zeros(len(at), np.uint64)
        for x in kinds:
            name = mix(name + x.astype(np.uint64))
        _, first, row, often = np.unique(name, return_index=True, return_inverse=True, return_counts=True)
        by_use = np.argsort(-often)
        save_hashes(folder, f"pasts-{part}", mixed[at])
        save_values(folder, f"past-rows-{part}", np.argsort(by_use)[row] + 1)
        save(folder, f"past-kinds-{part}", np.c_[np.zeros(4, np.int64), kinds[:, first[by_use]]])
        ends, followed = np.unique(past << np.uint64(32) | words.astype(np.uint64), return_counts=True)
        yield dealt((ends >> np.uint64(32)).astype(np.int64) // width, n_parts, ends, followed.astype(np.uint32))

    def store_pairs(batches):
        part = TaskContext.get().partitionId()
        keys, counts = totals(*gathered(batches, np.uint64, np.uint32))
        mixed = mix(keys)
        order = np.argsort(mixed)
        save_hashes(folder, f"pairs-{part}", mixed[order])
        save_values(folder, f"pair-counts-{part}", counts[order])
        before = (keys >> np.uint64(32)).astype(np.int64) - part * width
        kinds = [np.bincount(before, counts, width)] + [np.bincount(before[own], minlength=width) for own in (counts == 1, counts == 2, counts > 2)]
        save(folder, f"contexts-{part}", narrow(np.stack(kinds)))
        save(folder, f"sizes-{part}", np.bincount(np.minimum(counts, 5), minlength=6)[1:5])
        after, contexts = np.unique(keys & np.uint64(0xFFFFFFFF), return_counts=True)
        yield dealt(after.astype(np.int64) // width, n_parts, after, contexts.astype(np.uint32))

    def store_continuations(batches):
        part = TaskContext.get().partitionId()
        keys, counts = totals(*gathered(batches, np.uint64, np.uint32))
        save(folder, f"continuations-{part}", narrow(np.bincount(keys.astype(np.int64) - part * width, counts, width)))
        yield pa.RecordBatch.from_pydict({"part": [part], "total": [int(counts.sum())], "sizes": [np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()]})

    ends = (texts.mapInArrow(triples, f"{packed}, words binary").repartitionById(n_parts, F.col("part"))
            .mapInArrow(store_triples, packed).repartitionById(n_parts, F.col("part")).mapInArrow(store_pairs, packed)
            .repartitionById(n_parts, F.col("part")).mapInArrow(store_continuations, "part long, total long, sizes array<long>").collect())
    return {"folder": folder, "starts": starts, "width": width, "tokens": sum(r["total"] for r in found), "pairs": sum(r["total"] for r in ends),
            "triple_discounts": discounts(sum(np.array(load(folder, f"triple-sizes-{p}")) for p in range(n_parts))),
            "pair_discounts": discounts(sum(np.array(load(folder, f"sizes-{p}")) for p in range(n_parts))),
            "word_discounts": discounts(sum(np.array(r["sizes"]) for r in ends))}


def discounts(sizes: np.ndarray) -> list[float]:
    """What to take off counts of 1, 2, and 3 or more, from how many counts are 1, 2, 3 and 4."""
    one, two, three, four = (max(int(n), 1) for n in sizes)
    share = one / (one + 2 * two)
    return [0.0, *(min(max(k - (k + 1) * share * b / a, 0.1), k - 0.1) for k, a, b in ((1, one, two), (2, two, three), (3, three, four)))]


def score(docs: DataFrame, model: dict) -> DataFrame:
    """Base-10 log-probabilities of every row's text: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Tokens are the words and one end. ``base_score`` comes from word counts
    alone, with 0.1 added to each; ``score`` from the whole model. A null or
    empty text is its end alone. Repeated rows each get their own result.
    """
    def run(batches):
        folder, starts, width = model["folder"], model["starts"], model["width"]
        size, total = starts[-1], model["tokens"]
        n_parts = len(starts) - 1
        table = WordTable(folder, starts)
        counts = [load(folder, f"counts-{p}") for p in range(n_parts)]
        contexts, continuations, past_kinds = ([load(folder, f"{name}-{p}") for p in range(n_parts)] for name in ("contexts", "continuations", "past-kinds"))
        pairs, triples, past_rows = ([HashTable(folder, f"{name}-{p}", f"{values}-{p}") for p in range(n_parts)]
                                     for name, values in (("pairs", "pair-counts"), ("triples", "triple-counts"), ("pasts", "past-rows")))
        triple_off, off, word_off = (np.array(model[f"{name}_discounts"]) for name in ("triple", "pair", "word"))
        end = int(table.numbers(np.array([END]))[0])

        def by_part(keys, edges, read, shape=()):
            """Read values for sorted keys from the part each belongs to."""
            out = np.zeros((*shape, len(keys)))
            cuts = np.searchsorted(keys, edges)
            for p in np.flatnonzero(np.diff(cuts)):
                out[..., cuts[p]:cuts[p + 1]] = read(p, keys[cuts[p]:cuts[p + 1]])
            return out

        def after_two(past, number):
            """Each token's count after its two words before, and how often these were seen with words met once, twice or more."""
            keys, mixed = triple_keys(past, number), mix(past)
            part = part_of(mixed, n_parts).astype(np.min_scalar_type(n_parts))
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(n_parts + 1))
            met, kinds = np.zeros(len(keys), np.int64), np.zeros((4, len(keys)), np.int64)
            for p in np.flatnonzero(np.diff(cuts)):
                own = order[cuts[p]:cuts[p + 1]]
                met[own] = triples[p](keys[own])
                kinds[:, own] = past_kinds[p][:, past_rows[p](mix(mixed[own]))]
            return met, kinds

        edges = np.arange(n_parts + 1) * width
        sizes = np.zeros(3)
        for own in continuations:
            sizes += [(own == 1).sum(), (own == 2).sum(), (own > 2).sum()]
        spread = float(sizes @ word_off[1:]) / max(model["pairs"], 1) if size else 1.0
        for rows, tokens, bounds in token_hashes(batches):
            number = table.numbers(tokens)
            words, back = np.unique(number, return_inverse=True)
            known = words[words < size]
            pad = lambda x: np.pad(x, (0, len(words) - len(known)))
            count = pad(by_part(known, np.array(starts), lambda p, k: counts[p][k - starts[p]]))
            own = pad(by_part(known, edges, lambda p, k: continuations[p][k - p * width]))
            low = (np.maximum(own - word_off[np.minimum(own, 3).astype(int)], 0)) / max(model["pairs"], 1) + spread / (size + 1)
            seen, n1, n2, n3 = (pad(x) for x in by_part(known, edges, lambda p, k: contexts[p][:, k - p * width], (4,)))
            rest = np.where(seen > 0, (off[1] * n1 + off[2] * n2 + off[3] * n3) / np.maximum(seen, 1), 1.0)

            before = np.r_[end, number[:-1]]
            before[bounds[:-1]] = end
            prior = np.searchsorted(words, before)
            keys, again = np.unique(before.astype(np.uint64) << np.uint64(32) | number.astype(np.uint64), return_inverse=True)
            met = by_part(keys, edges.astype(np.uint64) << np.uint64(32), lambda p, k: pairs[p](mix(k)))[again]
            high = np.maximum(met - off[np.minimum(met, 3).astype(int)], 0) / np.maximum(seen[prior], 1)
            middle = high + rest[prior] * low[back]

            met, (seen, n1, n2, n3) = after_two(pasts(number, bounds, end), number)
            rest = np.where(seen > 0, (triple_off[1] * n1 + triple_off[2] * n2 + triple_off[3] * n3) / np.maximum(seen, 1), 1.0)
            logs = np.log10(np.maximum(met - triple_off[np.minimum(met, 3)], 0) / np.maximum(seen, 1) + rest * middle)
            base = np.log10((count + 0.1) / (total + 0.1 * (size + 1)))[back]
            add = lambda x: np.add.reduceat(x, bounds[:-1])
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(np.diff(bounds), pa.int64()), pa.array(add((number < size).astype(np.int64))),
                                              pa.array(add(base)), pa.array(add(logs))],
                                             names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double")
