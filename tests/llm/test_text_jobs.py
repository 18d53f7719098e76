"""The text operators on small rows made up here, odd ones included, against plain versions."""

import os
import random
import sys

import numpy as np
import pytest

sys.path.insert(0, os.path.dirname(__file__))
import plain
from fieldscope.llm import (decontamination, jaccard_join, kneser_ney, language_id, license_scan, line_dedup, packing,
                            personal_data, quality_rules, token_counts)
from fieldscope.llm.tokens import tokenizer_file

SCHEMA = "doc_id long, text string, n_words string, spans int"
NOTICE = "This notice is long enough to be repeated everywhere."


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("the wheat field was green and héad counts rose by noon in every plot of late June".split())
                    + rng.choice(["", "", ",", "s", "x1"]) for _ in range(n))


def corpus():
    """Copies, near copies, repeated lines, odd white space, null and empty texts, and one long text."""
    base = prose(1, 300)
    words = base.split()
    near = [" ".join([*words[:k], "changed", *words[k + 1:]]) for k in (10, 80, 150, 290)]
    texts = [base, base, *near, None, "", " \n\t", "one two", "one two", "One  two", NOTICE, "it's <|endoftext|> done  \n\n ok"]
    texts += [f"{prose(k, 40)}\n  {NOTICE.upper() if k % 2 else NOTICE}\t\n{prose(k + 50, 12)}" for k in range(2, 9)]
    texts += [prose(99, 4000), " ".join(["again and again"] * 40), "x" * 5000, " é \U0001F600 ٣٤ don't"]
    return list(enumerate(texts, 10))


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(d, t, "kept", 7) for d, t in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repeated_lines(docs, rows, nothing):
    from pyspark.sql import functions as F

    cut = line_dedup.drop_repeated_lines(docs)
    assert cut.columns[:4] == docs.columns
    found = by_id(cut.withColumn("digest", F.sha2("text", 256)))
    assert {d: (r["n_lines"], r["n_dropped"], r["digest"]) for d, r in found.items()} == plain.repeated_lines(rows)
    assert sum(r["n_dropped"] for r in found.values()) == 7
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def test_quality_measures(docs, rows, nothing):
    ledger = quality_rules.evaluate_rules(docs).withColumn("base_failed", ~quality_rules.passes("base"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert {d: tuple(r[n] for n in names) for d, r in by_id(ledger).items()} == {d: plain.quality(t) for d, t in rows}
    ablation = {r["rule"]: r["failed"] for r in quality_rules.rule_ablation(ledger).collect()}
    assert ablation["too_few_words"] == sum(plain.quality(t)[0] < 50 for _, t in rows)
    assert quality_rules.keep_good_documents(docs).columns == docs.columns
    assert quality_rules.evaluate_rules(nothing).count() == 0


def test_near_duplicates(docs, rows, nothing):
    found = by_id(jaccard_join.near_duplicate_groups(docs))
    expected = plain.near_duplicates(rows)
    assert {d: (r["n_shingles"], r["component_id"]) for d, r in found.items()} == expected
    kept = jaccard_join.keep_one_of_each_group(docs.union(docs))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, c in expected.values()})
    assert jaccard_join.near_duplicate_groups(nothing).count() == 0


@pytest.mark.parametrize("percent", [75, 90])
def test_near_duplicates_at_the_threshold(spark, percent):
    """Families whose members lie on both sides of the threshold, in sizes across the bands."""
    rng = random.Random(3)
    texts = []
    for size in (5, 7, 12, 19, 21, 34, 60, 140, 300):
        words = [f"w{size}x{i}" for i in range(size)]
        for _ in range(7):
            own = list(words)
            for _ in range(rng.randint(0, max(1, size // 30))):
                own[rng.randrange(size)] = f"n{rng.random()}"
            texts.append(" ".join(own[rng.randint(0, size // 10):]))
    rows = list(enumerate(texts))
    found = by_id(jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent / 100))
    assert {d: (r["n_shingles"], r["component_id"]) for d, r in found.items()} == plain.near_duplicates(rows, percent)


def test_short_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 900, n, np.uint64)) for n in (0, 1, 1, 40, 300, 2000)]
    sets += [sets[4][3:], np.r_[sets[3], np.uint64(5000)]]
    marks = jaccard_join.parity_marks(np.concatenate(sets), np.cumsum([0, *map(len, sets)])).to_pylist()
    for x, u in zip(sets, marks):
        for y, v in zip(sets, marks):
            apart = sum((a ^ b).bit_count() if a ^ b >= 0 else 64 - (~(a ^ b)).bit_count() for a, b in zip(u, v))
            assert apart <= len(np.setxor1d(x, y))
    assert marks[4] != marks[6]


def test_token_counts_and_packing_match_the_tokenizer(docs, rows, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    ids = {d: tokenizer.encode(t or "", add_special_tokens=False).ids for d, t in rows}
    counts = by_id(token_counts.count_tokens(docs, tokenizer_file()))
    assert {d: (r["n_bytes"], r["n_tokens"]) for d, r in counts.items()} == {d: (len((t or "").encode()), len(ids[d])) for d, t in rows}

    pieces = packing.pack_documents(docs, tokenizer_file(), 256).collect()
    for d, own in ids.items():
        parts = sorted((r for r in pieces if r["doc_id"] == d), key=lambda r: r["start"])
        assert b"".join(bytes(r["ids"]) for r in parts) == b"".join(i.to_bytes(4, "little") for i in [*own, packing.END_ID])
    windows = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == windows.get(r["sequence_id"], 0)
        windows[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(n <= 256 and n & (n - 1) == 0 for n in windows.values())
    assert token_counts.count_tokens(nothing, tokenizer_file()).count() == packing.pack_documents(nothing, tokenizer_file()).count() == 0


def test_benchmark_passages(spark, nothing):
    item = " ".join(f"q{i}" for i in range(20))
    items = spark.createDataFrame([(1, item), (2, "short item here"), (3, None), (4, item)], "item_id long, text string")
    texts = {1: f"before {item.upper()} after", 2: " ".join(f"q{i}" for i in range(12)), 3: "a Short, item: here b", 4: None,
             5: " ".join(f"q{i}" for i in range(3, 16)) + " " + " ".join(f"z{i}" for i in range(400)), 6: "short item"}
    docs = spark.createDataFrame([(d, t, "x") for d, t in texts.items()], "doc_id long, text string, items string")
    found = {d: (r["n_words"], r["n_hit"], r["items"]) for d, r in by_id(decontamination.find_passages(docs, items)).items()}
    assert found == {1: (22, 20, ["1", "4"]), 2: (12, 0, []), 3: (5, 3, ["2"]), 4: (0, 0, []), 5: (413, 13, ["1", "4"]), 6: (2, 0, [])}
    clean = by_id(decontamination.remove_passages(docs, items))
    assert sorted(clean) == [2, 4, 5, 6] and clean[5]["text"].startswith(" z0 ") and clean[2]["text"] == texts[2]
    assert decontamination.find_passages(nothing, items).count() == 0
    assert decontamination.find_passages(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_benchmark_items_without_an_id(spark):
    item = " ".join(f"q{i}" for i in range(20))
    items = spark.createDataFrame([(None, item), (None, "short item here"), (7, "another short one")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"before {item} after"), (2, "a short item here b"), (3, "another short one"), (4, "clean")], "doc_id long, text string")
    found = {d: (r["n_hit"], r["items"]) for d, r in by_id(decontamination.find_passages(docs, items)).items()}
    assert found == {1: (20, []), 2: (3, []), 3: (3, ["7"]), 4: (0, [])}
    assert sorted(by_id(decontamination.remove_passages(docs, items))) == [4]


def test_languages_on_held_out_texts(spark, docs, nothing):
    make = {"en": "the and with that this field wheat", "fr": "les des été avec champ blé où", "de": "und der nicht für Feld schön"}
    rows = [(lang, " ".join(random.Random(k).choices(words.split(), k=30))) for k in range(20) for lang, words in make.items()]
    model = language_id.learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    tests = [(k, " ".join(reversed(words.split()))) for k, words in enumerate(make.values())] + [(8, None), (9, "12 !?")]
    found = by_id(language_id.identify_languages(spark.createDataFrame(tests, "doc_id long, text string"), *model))
    assert [found[k]["lang_pred"] for k in (0, 1, 2, 8, 9)] == ["en", "fr", "de", "und", "und"]
    assert language_id.identify_languages(docs, *model).count() == docs.count()
    assert language_id.identify_languages(nothing, *model).count() == 0


def test_languages_against_a_plain_model(spark):
    labelled = [("en", "the field, the Wheat"), ("fr", "le champ d'été"), ("de", "das schöne Feld"), ("en", "a"), ("fr", "12")]
    model = language_id.learn_languages(spark.createDataFrame(labelled, "lang string, text string"))
    tests = list(enumerate(["the", "été 7", "Feld", "a", "le", "as th", "é,l", "wheat champ", "schön the field"]))
    found = by_id(language_id.identify_languages(spark.createDataFrame(tests, "doc_id long, text string").repartition(2), *model))
    for k, text in tests:
        expected = plain.language_scores(labelled, text, language_id.BUCKETS - 1)
        best = max(expected, key=expected.get)
        assert (found[k]["lang_pred"], found[k]["score"]) == (best, pytest.approx(expected[best], rel=1e-4)), text


def test_word_model(spark, docs, nothing):
    model = kneser_ney.learn(docs)
    found = by_id(kneser_ney.score(docs, model))
    assert found[10]["score"] > found[10]["base_score"] and found[16]["n_tokens"] == 1
    assert kneser_ney.score(nothing, model).count() == 0
    empty = kneser_ney.score(docs, kneser_ney.learn(nothing))
    assert empty.where("n_known > 0 or score > 0").count() == 0 and empty.count() == docs.count()


def test_personal_data(spark, nothing):
    # Addresses and numbers made up for the test.
    texts = {1: "mail a.b@mail.example.org, call +1 (555) 010-7788 or 4111 1111 1111 1111; host 10.0.0.255, not 10.0.0.256",
             2: None, 3: "@ @@ a@b +1 2 v1.2.3", 4: "é +44 20 7946 0958 and again 7946 0958"}
    docs = spark.createDataFrame(list(texts.items()) * 2, "doc_id long, text string")
    found = by_id(personal_data.find_personal_data(docs, *personal_data.learn_field(docs)))
    exact = {d: [(s["kind"], texts[d][s["start"]:s["end"]]) for s in r["spans"] if s["exact"]] for d, r in found.items()}
    assert exact == {1: [("email", "a.b@mail.example.org"), ("phone", "+1 (555) 010-7788"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.255")],
                     2: [], 3: [], 4: [("phone", "+44 20 7946 0958")]}
    assert ("phone", "7946 0958") in [(s["kind"], texts[4][s["start"]:s["end"]]) for s in found[4]["spans"] if not s["exact"]]
    assert personal_data.find_personal_data(nothing, *personal_data.learn_field(nothing)).count() == 0


def test_personal_data_repeated_often(spark):
    # Numbers made up for the test; most numbers of the same shape in the corpus are not phone numbers.
    text = "call +44 20 7946 0958 today" + "".join(f" and plot {w} asked for 7946 0958 again" for w in "abcdefghijklmnopqrstuvwxyz")
    others = [(k, f"lot {1000 + k} weighs {3000 + 7 * k} kilos and not {5000 + k} here") for k in range(1, 400)]
    docs = spark.createDataFrame([(0, text), *others], "doc_id long, text string")
    found = by_id(personal_data.find_personal_data(docs, *personal_data.learn_field(docs)))
    assert [text[s["start"]:s["end"]] for s in found[0]["spans"] if s["kind"] == "phone"] == ["+44 20 7946 0958"] + ["7946 0958"] * 26
    assert not any(found[k]["spans"] for k, _ in others)


def test_licenses(spark, nothing):
    statements = {
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "Licensed under the BSD 3-Clause License": "BSD-3-Clause",
        "Licensed under the Creative Commons Attribution 4.0 International License": "CC-BY-4.0",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
        "Released under the MIT License": "MIT",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "MPL-2.0",
        "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
        "under the terms of the GNU Lesser General Public\n * License as published by the Free Software Foundation; either version 2.1 of": "LGPL-2.1",
        "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "Licensed under either the MIT License or the Apache License 2.0": "Apache-2.0,MIT",
        "// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-2-Clause\n": "BSD-2-Clause,GPL-2.0",
        "All rights reserved": license_scan.RIGHTS,
        "A licence for all": "",
    }
    bodies = {p.read_text(): p.stem for p in license_scan.TEXTS.glob("*.txt")}
    wanted = list({**statements, **bodies}.items())
    texts = [(k, f"{prose(k, 3 * k)} {s}. {prose(k + 1, 9)}") for k, (s, _) in enumerate(wanted)]
    docs = spark.createDataFrame([*texts, (90, None), (91, "license"), (92, prose(5, 500))], "doc_id long, text string")
    found = {d: ",".join(r["licenses"]) for d, r in by_id(license_scan.find_licenses(docs)).items()}
    assert found == {**{k: name for k, (_, name) in enumerate(wanted)}, 90: "", 91: "", 92: ""}
    assert license_scan.find_licenses(nothing).count() == 0


# Names that the operators use for columns of their own while they work.
HELPERS = ["row", "id", "_id", "_text", "text_hash", "dropped", "_dropped", "hash", "position", "words", "lines", "_words", "_lines",
           "class", "root", "spans", "items", "hits", "bad", "document", "n_words", "failures", "first"]


def test_other_columns_pass_through_every_stage(spark):
    texts = [prose(k, 120) + f"\n{NOTICE}\n" + prose(k + 100, 40) for k in range(7)] + [prose(3, 120) + "\nother end"]
    docs = spark.createDataFrame([(k, t, *[f"{h} of {k}" for h in HELPERS]) for k, t in enumerate(texts)],
                                 "doc_id long, text string, " + ", ".join(f"`{h}` string" for h in HELPERS))
    items = spark.createDataFrame([(1, " ".join(texts[5].split()[:14])), (2, texts[6])], "item_id long, text string")
    stages = {"rules": (quality_rules.keep_good_documents, range(8)), "near-duplicates": (jaccard_join.keep_one_of_each_group, range(8)),
              "lines": (lambda d: line_dedup.drop_repeated_lines(d).select(d.columns), range(8)),
              "passages": (lambda d: decontamination.remove_passages(d, items, percent=20), range(6))}
    for name, (stage, ids) in stages.items():
        out = stage(docs)
        assert out.columns == docs.columns, name
        rows = by_id(out)
        assert set(ids) - {7} <= set(rows), name
        assert all(r[h] == f"{h} of {k}" for k, r in rows.items() for h in HELPERS), name
    assert len(by_id(stages["passages"][0](docs))[5]["text"]) < len(texts[5])


def test_two_texts_under_one_id(spark):
    """The near copy of another document goes, the distinct text of the same id stays."""
    first, other = prose(1, 200), prose(2, 200)
    docs = spark.createDataFrame([(1, first), (5, first + " end"), (5, other), (6, None), (6, "")], "doc_id long, text string")
    kept = jaccard_join.keep_one_of_each_group(docs.union(docs))
    assert sorted((r["doc_id"], r["text"] or "") for r in kept.collect()) == [(1, first), (5, other), (6, ""), (6, "")]


def test_very_long_runs_of_one_kind(spark):
    """A million non-Latin letters, dashes, blanks, points or tags in a row, beside words the patterns look for."""
    runs = ["п" * 10 ** 6, "-" * 10 ** 6, " " * 10 ** 6, "." * 10 ** 6, "\n" * 10 ** 6, " OR MIT" * 10 ** 5]
    texts = [f"license under{run}the MIT license. SPDX-License-Identifier: MIT{run} end" for run in runs]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all("MIT" in r["licenses"] for r in license_scan.find_licenses(docs).collect())
    assert quality_rules.evaluate_rules(docs).where("n_words > 0").count() == line_dedup.drop_repeated_lines(docs).count() == len(runs)

    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file())
    found = {d: 0 for d in range(len(runs))}
    ids = {}
    for r in sorted(packing.pack_documents(docs, tokenizer_file()).collect(), key=lambda r: r["start"]):
        ids[r["doc_id"]] = ids.get(r["doc_id"], b"") + bytes(r["ids"])
        found[r["doc_id"]] += r["length"]
    for d in (2, 4):
        own = tokenizer.encode(texts[d], add_special_tokens=False).ids
        assert found[d] == len(own) + 1 and ids[d] == b"".join(i.to_bytes(4, "little") for i in [*own, packing.END_ID])


def test_word_model_against_a_plain_one(spark, docs, rows, nothing):
    held = [*rows, (900, "the wheat unseen words field"), (901, None), (902, "over and over and over")]
    often = [(k, "over and " * k) for k in (300, 301)]  # counts beyond one byte
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(often, "doc_id long, text string"))
    expected = plain.word_scores([t for _, t in [*rows, *often]], held)
    scored = spark.createDataFrame(held, "doc_id long, text string")
    for d, r in by_id(kneser_ney.score(scored, kneser_ney.learn(docs))).items():
        assert tuple(r)[1:] == pytest.approx(expected[d]), d
    without_training = by_id(kneser_ney.score(scored, kneser_ney.learn(nothing)))
    assert all(r["base_score"] == 0 for r in without_training.values())


@pytest.mark.parametrize("block_chars", [50, 10 ** 6])
def test_passages_against_every_window(spark, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination.store_automata, "__defaults__", (block_chars,))
    rng = random.Random(6)

    def words(n):
        return [rng.choice("aa b é c1 d".split()) for _ in range(n)]

    items = [(k, " ".join(words(rng.choice([0, 1, 3, 9, 13, 14, 30])))) for k in range(12)] + [(77, None)]
    texts = []
    for k in range(60):
        own = words(rng.choice([0, 2, 20, 60]))
        for _, item in rng.sample(items[:12], 2):
            at = rng.randint(0, len(own))
            part = item.split()
            own[at:at] = part[rng.randint(0, 2):len(part) - rng.randint(0, 2)]
        texts.append((k, rng.choice([" ", ", ", "\n"]).join(own).replace("aa", rng.choice(["aa", "AA"]))))
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {d: (r["n_words"], r["n_hit"], r["items"]) for d, r in by_id(found).items()} == {d: plain.benchmark_hits(t, items) for d, t in texts}
