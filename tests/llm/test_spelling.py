"""Spelling variants against trying every edit, on words made up for the test."""

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))
import plain
from fieldscope.llm import spelling


def made_up_texts():
    """Words over few letters, so that many lie one letter apart, with counts from 1 to some thousand."""
    rng = random.Random(4)
    stems = ["".join(rng.choice("abé") for _ in range(rng.randint(6, 11))) for _ in range(60)]
    words = []
    for k, stem in enumerate(stems):
        words += [stem] * 12 ** (k % 4)
        for _ in range(6):
            at = rng.randrange(len(stem))
            words += [stem[:at] + rng.choice(["", "a", "bé", "É"]) + stem[at + rng.randint(0, 1):]] * rng.choice([1, 2, 3, 20])
    words += ["kernelsabc"] * 300 + ["kernelsabd"] * 25 + ["kernelsaed"] * 2
    rng.shuffle(words)
    return [" ".join(words[k::9]) for k in range(9)] + [None, "", "aaaaaaaa1aaaaaaaa-AAAAAAAA aaaaaaa", "x" * 3000 + " " + "x" * 3000, "ab×baab÷ab ab×baab÷ab"]


def found(df):
    return {r["word"]: tuple(r)[1:] for r in df.collect()}


def test_spellings(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, k) for k, t in enumerate(texts)], "text string, n int").repartition(3)
    expected = plain.spellings(texts)
    assert found(spelling.group_spellings(docs)) == expected
    assert sum(form is not None for form, *_ in expected.values()) > 20
    assert any(form != root for form, root, *_ in expected.values() if form)
    assert spelling.group_spellings(docs.limit(0)).count() == 0


@pytest.mark.parametrize("group_words", [3, 1000])
def test_large_groups_are_searched_in_blocks(spark, group_words):
    words = spelling.count_words(spark.createDataFrame([(t,) for t in made_up_texts()], "text string")).cache()
    expected = {w: (x[3]) for w, x in plain.spellings(made_up_texts()).items() if x[3]}
    assert {r["word"]: r["n_near"] for r in spelling.near_words(words, group_words=group_words).collect()} == expected
