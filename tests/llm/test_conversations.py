"""Conversation repair against a search over all edits, on turns made up for the test."""

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))
import plain
from fieldscope.llm import conversations


def made_up_turns():
    rng = random.Random(7)
    rows = []
    for conv in range(120):
        for turn in range(rng.choice([1, 2, 3, 5, 8, 13])):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]) if rng.random() < 0.5 else ["user", "assistant"][turn % 2]
            text = rng.choice(["Yes.", "So what?", "cut off", " \t", "", None, "ends with blanks! \n", f"own {turn}.", f"own {turn}."])
            rows.append((conv, rng.choice([turn, turn, turn, turn + 3, None]), role, text))
    long = [(500, k, ["user", "assistant"][k % 2] if k % 17 else "user", f"turn {k}" + "." * (k % 5 > 0)) for k in range(400)]
    return [*rows, *rows[::9], *long]


@pytest.mark.parametrize("chunk_turns", [2, 7, 1 << 16])
def test_repairs(spark, chunk_turns):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, "x") for r in rows] + [(None, 1, "user", "Lost.", "y")], "conv_id long, turn int, role string, text string, at string").repartition(5)
    summary, repaired = conversations.repair_conversations(turns, chunk_turns)
    found = {r["conv_id"]: tuple(r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "digest"))
             for r in summary.join(conversations.conversation_digests(repaired), "conv_id").collect()}
    own = {}
    for conv, *row in rows:
        own.setdefault(conv, []).append(row)
    expected = {conv: plain.repaired(turns) for conv, turns in own.items()}
    assert {c: v for c, v in found.items() if v != expected[c]} == {} and found.keys() == expected.keys()


def test_no_turns(spark):
    nothing = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    summary, repaired = conversations.repair_conversations(nothing)
    assert summary.count() == repaired.count() == conversations.conversation_digests(repaired).count() == 0
