"""Quality scores: held-out accuracy, the fitted sums and the calibration, on texts made up for the test."""

import random

import numpy as np

from fieldscope.llm import quality_classifier as qc


def made_up(n, first=0):
    rng = random.Random(first)
    rows = []
    for k in range(first, first + n):
        words = [rng.choice("the field was green and counts rose by noon in late june".split()) + rng.choice(["", "s", "ed"]) for _ in range(rng.randint(20, 200))]
        good = k % 3 > 0
        if not good:
            words = [w.upper() + "!!" for w in words] if k % 2 else [words[0]] * 40 + words[:9]
        rows.append((k, " ".join(words), float(good)))
    return rows


def test_scores_of_held_out_texts(spark):
    rows = made_up(600)
    docs = spark.createDataFrame([(k, t, "x") for k, t, _ in [*rows, *made_up(200, 1000)]] + [(5000, None, "x"), (5001, "", "x"), (None, "text", "x")],
                                 "doc_id long, text string, stats string").repartition(3)
    labels = spark.createDataFrame([(k, y) for k, _, y in rows] + [(1, None), (None, 1.0), (9999, 1.0)], "doc_id long, label double")
    stats = qc.document_statistics(docs)
    scores = {r["doc_id"]: r["score"] for r in qc.score_quality(stats, qc.learn_quality(stats, labels)).collect()}
    assert len(scores) == 803 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[k] >= 0.5) == (y == 1) for k, _, y in made_up(200, 1000)]) > 0.97


def test_without_labels_or_texts(spark):
    stats = qc.document_statistics(spark.createDataFrame([(1, "a text")], "doc_id long, text string"))
    nothing = spark.createDataFrame([], "doc_id long, label double")
    assert [tuple(r) for r in qc.score_quality(stats, qc.learn_quality(stats, nothing)).collect()] == [(1, 0.5)]
    assert qc.score_quality(stats.limit(0), qc.learn_quality(stats, spark.createDataFrame([(1, 1.0)], "doc_id long, label double"))).count() == 0


def test_normal_equations_equal_direct_sums(spark):
    draw = np.random.default_rng(2)
    table, label, fold = draw.normal(size=(300, qc.STATISTICS)).astype(np.float32), draw.integers(0, 2, 300).astype(float), draw.integers(0, qc.FOLDS, 300)
    rows = spark.createDataFrame([(x.tolist(), float(y), int(f)) for x, y, f in zip(table, label, fold)], "stats array<float>, label double, fold int").repartition(4)
    features = qc.KernelFeatures(table.mean(axis=0), table.std(axis=0))
    full = np.column_stack([features(table.astype(float)), label])
    sums = qc.normal_equations(rows, features)
    assert all(np.allclose(sums[k], full[fold == k].T @ full[fold == k]) for k in range(qc.FOLDS))
    weights = qc.ridge(sums.sum(axis=0), 1e-3)
    assert np.isclose(qc.squared_error(sums[1], weights), ((full[fold == 1, :-1] @ weights - label[fold == 1]) ** 2).sum())


def test_statistics_of_one_text():
    data = np.frombuffer("Go go é 1!\nnow now now".encode(), np.uint8)
    stats = qc.statistics(data, np.array([0, len(data)]), qc.WordHasher(), qc.class_table(qc.SPACES))[0]
    n = len(data)
    assert np.allclose(stats[:9] ** 2 * n, [1, 12, 1, 0, 1, 0, 0, 1, 2])
    assert np.allclose(stats[9:], [np.log(8), 17 / 7, np.sqrt((4 + 4 + 4 + 4 + 27) / 7), 4 / 7, 3 / 7, 1 / 7, np.log(1 + 7 / 2)])


def test_increasing_fit():
    x, y = qc.increasing(np.array([0.0, 1.0, 2.0, 3.0]), np.array([0.1, 0.6, 0.2, 0.9]), np.array([1.0, 1.0, 3.0, 1.0]))
    assert np.allclose(x, [0, 1.75, 3]) and np.allclose(y, [0.1, 0.3, 0.9])
