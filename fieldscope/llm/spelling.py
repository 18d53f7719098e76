"""Spelling variants: words one letter apart, each led to the far more frequent form it stands for.

Words one letter apart share their first or their second half. Within the words
that share a half, a bit-sliced index holds one bit set per position and letter,
one bit a word, so a few operations a letter compare a word with all others.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldscope.session import stage_table

# What words are made of: ASCII letters and those of Latin-1, with the two signs between them.
LETTERS = "[A-Za-zÀ-ÿ]"
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Different words that a task counts before it hands them on.
HELD = 500_000
# Words of one half that are searched by one task; more are dealt to several.
GROUP_WORDS = 50_000


def lower_ascii(text: str) -> str:
    """``text`` with A-Z alone in lower case."""
    return text.encode().translate(LOWER).decode()


def count_words(docs: DataFrame, min_chars: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n``: the runs of at least ``min_chars`` letters found ``min_count`` times or more in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = re.compile(LETTERS + "{%d,}" % min_chars), Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(words.findall(lower_ascii(text.as_py() or "")))
                if len(counts) > HELD:
                    yield counted()
                    counts.clear()
        yield counted()

    return (docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


class LetterIndex:
    """Bit sets of words by position and letter, for finding all words exactly one letter from another."""

    def __init__(self, words: list[str]):
        self.all = (1 << len(words)) - 1
        self.lengths: dict[int, int] = defaultdict(int)
        self.at: list[dict[str, int]] = [defaultdict(int) for _ in range(max(map(len, words), default=0) + 1)]
        for i, word in enumerate(words):
            self.lengths[len(word)] |= 1 << i
            for place, letter in enumerate(word):
                self.at[place][letter] |= 1 << i

    def letters(self, place: int, letter: str) -> int:
        return self.at[place].get(letter, 0) if 0 <= place < len(self.at) else 0

    def one_letter_off(self, word: str, same_start: int | None = None) -> tuple[int, int, int]:
        """The words that have one letter replaced, one more, and one less.

        ``same_start`` leaves out words that share as many first letters.
        """
        exact, replaced, longer, shorter = self.all, 0, 0, 0
        left_out = 0
        for i, letter in enumerate(word):
            if i == same_start:
                left_out = exact
            here = self.letters(i, letter)
            longer = (longer | exact) & self.letters(i + 1, letter)
            shorter = shorter & self.letters(i - 1, letter) | exact
            replaced = replaced & here | exact & ~here
            exact &= here
        if len(word) == same_start:
            left_out = exact
        size = self.lengths.get
        return (replaced & size(len(word), 0) & ~left_out, (longer | exact) & size(len(word) + 1, 0) & ~left_out,
                shorter & size(len(word) - 1, 0) & ~left_out)


def _halves(min_chars: int) -> Column:
    """A word's halves: once as the shorter or equal word of a pair (``size`` its length), once as the longer one.

    ``half`` is the shared part, ``rest`` the other one; ``front`` says which comes first.
    """
    def parts(size: Column) -> list[Column]:
        first = F.floor(size / 2).cast("int")
        end = F.char_length("word") - (size - first)
        start = F.lit(1)
        return [F.struct(size.alias("size"), F.lit(True).alias("front"), F.substr("word", start, first).alias("half"),
                         F.substr("word", first + 1).alias("rest")),
                F.struct(size.alias("size"), F.lit(False).alias("front"), F.substr("word", end + 1).alias("half"),
                         F.substr("word", start, end).alias("rest"))]

    length = F.char_length("word")
    return F.filter(F.array(*parts(length), *parts(length - 1)), lambda x: x["size"] >= min_chars)


def _neighbours(size: int, front: bool, half: str, members: list[tuple[int, str]],
                seekers: Iterable[tuple[int, str]]) -> Iterator[tuple[str, int, int, str]]:
    """Each seeking word with the number of members one letter off, and the most frequent one with its count."""
    def whole(rest: str) -> str:
        return half + rest if front else rest + half

    members.sort(key=lambda m: (-m[0], whole(m[1])))
    index = LetterIndex([rest for _, rest in members])
    for _, rest in seekers:
        replaced, longer, shorter = index.one_letter_off(rest, None if front else size // 2)
        near = replaced | longer if len(half) + len(rest) == size else shorter
        if near:
            n, best = members[(near & -near).bit_length() - 1]
            yield whole(rest), near.bit_count(), n, whole(best)


def near_words(vocabulary: DataFrame, min_chars: int = 7, group_words: int = GROUP_WORDS) -> DataFrame:
    """``word``, ``n_near`` and ``best`` of every word with others one letter off.

    ``best`` holds the count ``n`` and the ``word`` of the most frequent of them, the first by code
    points among equals. ``vocabulary`` has distinct ``word`` and ``n``. Every pair
    meets in one group only: that of their first half if they share it. Groups
    of more than ``group_words`` are cut into blocks, each searched for all words.
    """
    halves = vocabulary.select("n", F.inline(_halves(min_chars)))
    group = ["size", "front", "half"]
    large = stage_table(halves.groupBy(*group).agg(F.ceil(F.count("*") / group_words).cast("int").alias("blocks")).where("blocks > 1"), "large-groups")
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = (halves.join(large, group, "left")
             .select(*group, "rest", "n", F.pmod(F.xxhash64("rest"), blocks).alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
             .select(*group, "block", (F.col("own") != F.col("block")).alias("guest"), "rest", "n"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []

        def found() -> pa.RecordBatch:
            words, n_near, counts, best = map(list, zip(*out)) if out else ([], [], [], [])
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(n_near, pa.int64()),
                                               pa.array(counts, pa.int64()), pa.array(best, pa.string())], names=["word", "n_near", "n", "best"])

        for (size, front, half, _), own in groupby(rows(batches), key=lambda r: r[:4]):
            members: list[tuple[int, str]] = []
            for guest, part in groupby(own, key=lambda r: r[4]):
                seekers = ((r[6], r[5]) for r in part)
                if not guest:
                    members = list(seekers)
                    seekers = list(members) if len(members) > 1 else ()
                out.extend(_neighbours(size, front, half, members, seekers))
                if len(out) > 20_000:
                    yield found()
        yield found()

    order = [*group, "block", "guest"]
    best = F.min(F.struct((-F.col("n")).alias("rank"), F.col("best").alias("word")))
    return (dealt.repartition(*group, "block").sortWithinPartitions(*order).mapInArrow(run, "word string, n_near long, n long, best string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.struct((-F.col("best.rank")).alias("n"), "best.word").alias("best")))


def last_forms(forms: DataFrame, hops: int) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that starts at each ``word`` with a ``form``.

    Chains have at most ``hops`` links; each pass doubles the links followed.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(max(hops - 1, 0).bit_length()):
        roots = stage_table(roots, "forms")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"))
    return roots


def group_spellings(docs: DataFrame, min_chars: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """The words of all texts with the form each is a variant of: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Words are runs of at least ``min_chars`` letters, A-Z in lower case, that
    occur ``min_count`` times or more (``n``). ``n_near`` counts those exactly one inserted, deleted
    or replaced letter away. The most frequent of them is the word's ``form`` if
    it occurs ``ratio`` times as often or more; ``root`` is the last form reached so, or
    the word itself. Null and empty texts have no words, repeated rows count
    again, and other columns are ignored.
    """
    vocabulary = stage_table(count_words(docs, min_chars, min_count), "vocabulary")
    is_form = F.col("best.n") >= ratio * F.col("n")
    words = stage_table(vocabulary.join(near_words(vocabulary, min_chars), "word", "left").select(
        "word", F.when(is_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.n")).alias("form_n")), "spellings")
    most = words.agg(F.max("form_n")).first()[0] or 1
    roots = last_forms(words.where("form is not null"), math.ceil(math.log(most, ratio)) + 1)
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
