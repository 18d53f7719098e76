"""Personal data in texts: exact patterns, extended by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and international
phone numbers. A random field then labels every token with a digit or an at
sign: neighbours influence each other, and so do repeats of a token anywhere in
the document, so a number that was written in full once is also found where it
is written in part. What it knows of token shapes and neighbours it learns from
the patterns' own finds across the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
OTHER = len(KINDS)
SHAPES = 1 << 14
ROUNDS = 8
# How strongly repeats of a token pull towards one label, in nats: short numbers recur by chance,
# while each digit of a longer one makes that ten times less likely.
REPEAT_PULL = 2.0
DIGIT_PULL = np.log(10)
# Log-potential of labels that a group of repeats cannot have; outweighs any number of members.
NEVER = -1e6
# Neighbours are labelled tokens at most so many characters apart.
REACH = 12

Span = tuple[int, int, int]  # start, kind, end


class Patterns:
    """The exact patterns; matches are leftmost and do not overlap within a kind."""

    def __init__(self) -> None:
        self.local = re.compile(r"[A-Za-z0-9._%+-]")
        self.domain = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
        self.ip = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
        self.card = re.compile(r"[0-9](?:[ -]?[0-9])+")
        self.phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

    def emails(self, text: str) -> Iterator[tuple[int, int]]:
        done, at = 0, text.find("@")
        while at >= 0:
            start = at
            while start > done and self.local.match(text, start - 1):
                start -= 1
            found = self.domain.match(text, at + 1) if start < at else None
            done = found.end() if found else at + 1
            if found:
                yield start, done
            at = text.find("@", done)

    def find(self, text: str) -> list[Span]:
        """All spans in order of start and kind."""
        spans = [(a, 0, b) for a, b in self.emails(text)]
        for m in self.ip.finditer(text):
            if all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or 0) < 256 for x in m.group().split(".")):
                spans.append((m.start(), 1, m.end()))
        for m in self.card.finditer(text):
            digits = [ord(c) - 48 for c in m.group() if c not in " -"]
            if 14 <= len(digits) <= 19 and sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
                                               for i, d in enumerate(reversed(digits))) % 10 == 0:
                spans.append((m.start(), 2, m.end()))
        if "+" in text:
            for m in self.phone.finditer(text):
                if 10 <= sum(c.isdigit() for c in m.group()) <= 15:
                    spans.append((m.start(), 3, m.end()))
        return sorted(spans)


def shape_of(token: str) -> int:
    """A number for a token's outline: runs of letters, and runs of digits with their lengths."""
    outline = re.sub(r"[0-9]+", lambda m: f"9{min(len(m.group()), 20)}", re.sub(r"[^\W\d_]+", "a", token))
    return crc32(outline.encode()) % SHAPES


def marked_tokens(text: str, spans: list[Span], signs: re.Pattern, blank: re.Pattern) -> list[tuple[int, int, int]]:
    """Start, end and kind of each token with a digit or at sign, without outer punctuation; the kind is its pattern's."""
    tokens, at, k = [], 0, 0
    while found := signs.search(text, at):
        i = found.start()
        start = max(text.rfind(" ", at, i) + 1, at)
        for gap in blank.finditer(text, start, i):
            start = gap.end()
        gap = blank.search(text, i)
        end = at = gap.start() if gap else len(text)
        token = text[start:end]
        start += len(token) - len(token.lstrip("\"'<[,;:"))
        end -= len(token) - len(token.rstrip("\"'>].,;:!?"))
        while k < len(spans) and spans[k][2] <= start:
            k += 1
        kind = next((s[1] for s in spans[k:k + len(KINDS)] if s[0] < end and s[2] > start), OTHER)
        tokens.append((start, end, kind))
    return tokens


def learn_field(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log-potentials of kinds by token shape, and of neighbouring kinds, from all texts.

    Spark adds up the counts; the tables that come to the driver have a fixed size.
    """
    def run(batches):
        patterns, signs, blank = Patterns(), re.compile("[0-9@]"), re.compile(r"\s")
        shapes, nexts = Counter(), Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text and signs.search(text):
                    tokens = marked_tokens(text, patterns.find(text), signs, blank)
                    shapes.update(shape_of(text[a:b]) * (OTHER + 1) + kind for a, b, kind in tokens)
                    nexts.update(x[2] * (OTHER + 1) + y[2] for x, y in zip(tokens, tokens[1:]) if y[0] - x[1] <= REACH)
        rows = [(0, k, n) for k, n in shapes.items()] + [(1, k, n) for k, n in nexts.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], names=["what", "cell", "n"])

    counts = (docs.select(F.col("text").cast("string")).mapInArrow(run, "what long, cell long, n long")
              .groupBy("what", "cell").agg(F.sum("n").alias("n")).toPandas())
    tables = []
    for what, rows in ((0, SHAPES), (1, OTHER + 1)):
        own = counts[counts["what"] == what]
        table = np.zeros(rows * (OTHER + 1))
        table[own["cell"].to_numpy(np.int64)] = own["n"]
        tables.append(table.reshape(rows, OTHER + 1))
    by_shape = tables[0] + np.array([0.1] * OTHER + [1.0])
    joint = tables[1] + tables[1].T + 1
    joint /= joint.sum()
    return (np.log(by_shape / by_shape.sum(axis=1, keepdims=True)),
            np.clip(np.log(joint / joint.sum(0) / joint.sum(1)[:, None]), -2, 2))


def label_tokens(unary: np.ndarray, chain: np.ndarray, repeats: np.ndarray, pulls: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Each node's beliefs after loopy message passing over neighbour links and links of repeats to their group."""
    links = np.concatenate([chain, repeats])
    pull = np.eye(OTHER + 1) * pulls[:, None, None]
    weights = np.concatenate([np.broadcast_to(near, (len(chain), OTHER + 1, OTHER + 1)), pull])
    source, target = np.r_[links[:, 0], links[:, 1]], np.r_[links[:, 1], links[:, 0]]
    weights = np.concatenate([weights, weights.transpose(0, 2, 1)])
    messages = np.zeros((len(source), OTHER + 1))
    back = np.r_[np.arange(len(links)) + len(links), np.arange(len(links))]
    beliefs = unary.copy()
    for _ in range(ROUNDS if len(links) else 0):
        out = np.logaddexp.reduce((beliefs[source] - messages[back])[:, :, None] + weights, axis=1)
        messages = (messages + out - out.max(axis=1, keepdims=True)) / 2
        beliefs = unary.copy()
        np.add.at(beliefs, target, messages)
    return beliefs


def find_personal_data(docs: DataFrame, by_shape: np.ndarray, near: np.ndarray) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``exact``) of every row's text.

    Positions count characters, ``end`` is exclusive, and spans are ordered by
    start and kind. ``exact`` spans match a pattern and are always there;
    the field adds others, never over an exact one. Null and empty texts have
    none. Repeated rows each get their own result; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast((by_shape, near))

    def added(texts: list[str], found: list[list[Span]], signs, blank) -> list[list[Span]]:
        weights, pairs = model.value
        tokens, chain, groups = [], [], []
        for doc, text in enumerate(texts):
            own = marked_tokens(text, found[doc], signs, blank) if signs.search(text) else []
            seen: dict[str, list[int]] = {}
            for k, (a, b, kind) in enumerate(own):
                at = len(tokens)
                if k and a - own[k - 1][1] <= REACH:
                    chain.append((at - 1, at))
                digits = re.sub("[^0-9]", "", text[a:b])
                key = digits if len(digits) > 3 else text[a:b].lower()
                seen.setdefault(key, []).append(at)
                tokens.append((doc, a, b, kind, shape_of(text[a:b])))
            groups += [(len(key) * DIGIT_PULL if len(key) > 3 and key.isdigit() else REPEAT_PULL, members)
                       for key, members in seen.items() if len(members) > 1]
        out: list[list[Span]] = [[] for _ in texts]
        if not tokens:
            return out
        table = np.array(tokens)
        unary = weights[table[:, 4]].copy()
        sure = np.flatnonzero(table[:, 3] != OTHER)
        unary[sure] = -20
        unary[sure, table[sure, 3]] = 0
        # Repeats meet in one node per group. Where patterns found some of them, their kinds alone decide it.
        shared, repeats, pulls = np.zeros((len(groups), OTHER + 1)), [], []
        for k, (pull, members) in enumerate(groups):
            exact = [x for x in table[members, 3].tolist() if x != OTHER]
            if exact:
                shared[k] = [np.log(exact.count(kind) / len(exact)) if kind in exact else NEVER for kind in range(OTHER + 1)]
            own = [x for x in members if table[x, 3] == OTHER]
            repeats += [(len(tokens) + k, x) for x in own]
            pulls += [pull] * len(own)
        links = [np.array(x, np.int64).reshape(-1, 2) for x in (chain, repeats)]
        kinds = label_tokens(np.concatenate([unary, shared]), *links, np.array(pulls), pairs)[:len(tokens)].argmax(axis=1)
        for (doc, a, b, kind, _), new in zip(tokens, kinds.tolist()):
            if kind == OTHER and new != OTHER and b > a:
                if out[doc] and out[doc][-1][1] == new and a - out[doc][-1][2] == 1:
                    a = out[doc].pop()[0]
                out[doc].append((a, new, b))
        return out

    def run(batches):
        patterns, signs, blank = Patterns(), re.compile("[0-9@]"), re.compile(r"\s")
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                texts = [x or "" for x in rows.column(1).to_pylist()]
                found = [patterns.find(x) if signs.search(x) else [] for x in texts]
                more = added(texts, found, signs, blank)
                spans = [[{"kind": KINDS[k], "start": a, "end": b, "exact": exact} for a, k, b, exact in
                          sorted([(*s, True) for s in x] + [(*s, False) for s in y])] for x, y in zip(found, more)]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(spans, pa.list_(pa.struct([
                    ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("exact", pa.bool_())])))], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, spans array<struct<kind: string, start: bigint, end: bigint, exact: boolean>>")
