"""Per-image matching, error lists, threshold sweep and average precision."""

import random

import pytest
from pyspark.sql import functions as F

from fieldscope.operators.matching import Evaluation, average_precision, iou_pairs, threshold_sweep

TRUTH = "image_key string, box_idx int, x1 double, y1 double, x2 double, y2 double"
DETS = "model string, image_key string, det_idx int, x1 double, y1 double, x2 double, y2 double, conf double"


def _eval(spark, truth, dets, keys, models=("m",)):
    t = spark.createDataFrame(truth, TRUTH)
    d = spark.createDataFrame(dets, DETS)
    k = spark.createDataFrame([(x,) for x in keys], "image_key string")
    return Evaluation(t, d, k, list(models))


def test_duplicate_detections_are_not_false_positives(spark):
    ev = _eval(spark, [("a", 0, 0.0, 0.0, 10.0, 10.0)],
               [("m", "a", 0, 0.0, 0.0, 10.0, 10.0, 0.9), ("m", "a", 1, 0.0, 0.0, 10.0, 10.0, 0.8)], ["a"])
    r = ev.evaluate_images().first()
    assert (r.n_truth, r.tp, r.fp, r.fn) == (1, 1, 0, 0)
    assert r.avg_conf == 0.85


def test_one_detection_matches_two_truth_boxes(spark):
    ev = _eval(spark, [("a", 0, 0.0, 0.0, 10.0, 10.0), ("a", 1, 3.0, 0.0, 13.0, 10.0)],
               [("m", "a", 0, 0.0, 0.0, 10.0, 10.0, 0.9)], ["a"])
    r = ev.evaluate_images().first()
    assert (r.tp, r.fp, r.fn) == (2, 0, 0)


def test_iou_of_exactly_half_matches(spark):
    ev = _eval(spark, [("a", 0, 10.0, 10.0, 50.0, 50.0)], [("m", "a", 0, 10.0, 10.0, 50.0, 30.0, 0.9)], ["a"])
    assert ev.false_negatives(0.5).count() == 0
    assert ev.evaluate_images().first().tp == 1


def test_model_without_detections_still_records_misses(spark):
    ev = _eval(spark, [("a", 0, 0.0, 0.0, 10.0, 10.0)], [("m", "a", 0, 0.0, 0.0, 10.0, 10.0, 0.9)], ["a"],
               models=("m", "silent"))
    fn = {r.model: r.best_iou for r in ev.false_negatives(0.5).collect()}
    assert fn == {"silent": 0.0}


def test_false_positive_types(spark):
    ev = _eval(spark, [("a", 0, 0.0, 0.0, 10.0, 10.0)],
               [("m", "a", 0, 100.0, 100.0, 110.0, 110.0, 0.91234),
                ("m", "a", 1, 5.0, 5.0, 15.0, 15.0, 0.5)], ["a"])
    rows = {r.det_idx: r for r in ev.false_positives().collect()}
    assert rows[0].error_type == "hallucination" and rows[0].max_iou == 0.0 and rows[0].conf == 0.9123
    assert rows[1].error_type == "localization" and rows[1].max_iou == round(25 / 175, 4)


def _random_scene(seed, n_images=12):
    rng = random.Random(seed)
    truth, dets = [], []
    for i in range(n_images):
        key = f"k{i}"
        boxes = []
        for b in range(rng.randint(0, 25)):
            x, y = rng.uniform(-10, 1000), rng.uniform(-10, 1000)
            w, h = rng.uniform(0, 90), rng.uniform(5, 90)
            boxes.append((x, y, x + w, y + h))
            truth.append((key, b, x, y, x + w, y + h))
        for m in ("m1", "m2"):
            for d in range(rng.randint(0, 30)):
                if boxes and rng.random() < 0.7:
                    x1, y1, x2, y2 = rng.choice(boxes)
                    j = rng.uniform(-8, 8)
                    box = (x1 + j, y1 + j, x2 + j, y2 + j)
                else:
                    x, y = rng.uniform(0, 1000), rng.uniform(0, 1000)
                    box = (x, y, x + rng.uniform(1, 80), y + rng.uniform(1, 80))
                dets.append((m, key, d, *box, rng.choice([0.3, 0.6, round(rng.uniform(0.06, 0.99), 4)])))
    return truth, dets


def test_cell_join_equals_plain_join(spark):
    truth, dets = _random_scene(1)
    t, d = spark.createDataFrame(truth, TRUTH), spark.createDataFrame(dets, DETS)
    a = sorted(tuple(r) for r in iou_pairs(t, d, cell=64.0).collect())
    b = sorted(tuple(r) for r in iou_pairs(t, d, cell=None).collect())
    assert a == b and len(a) > 0


def test_counts_laws_and_sweep(spark):
    truth, dets = _random_scene(2)
    keys = sorted({t[0] for t in truth} | {d[1] for d in dets})
    t, d = spark.createDataFrame(truth, TRUTH), spark.createDataFrame(dets, DETS)
    k = spark.createDataFrame([(x,) for x in keys], "image_key string")
    ev = Evaluation(t, d.where("conf > 0.25"), k, ["m1", "m2"]).evaluate_images()
    for r in ev.collect():
        assert r.tp + r.fn == r.n_truth
    sums = {r.model: r for r in ev.groupBy("model").agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"),
                                                         F.sum("fn").alias("fn")).collect()}
    sweep = threshold_sweep(t, d, ["m1", "m2"], [k / 20 for k in range(1, 20)]).collect()
    for m in ("m1", "m2"):
        rows = sorted((r for r in sweep if r.model == m), key=lambda r: r.c)
        at = next(r for r in rows if r.c == 0.25)
        assert (at.tp, at.fp, at.fn) == (sums[m].tp, sums[m].fp, sums[m].fn)
        assert all(a.fn <= b.fn for a, b in zip(rows, rows[1:]))


def _ap_direct(truth, dets, model, thresholds):
    def iou(a, b):
        w = max(min(a[2], b[2]) - max(a[0], b[0]), 0.0)
        h = max(min(a[3], b[3]) - max(a[1], b[1]), 0.0)
        inter = w * h
        union = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - inter
        return inter / union if union > 0 else 0.0

    by_img = {}
    for t in truth:
        by_img.setdefault(t[0], []).append(t)
    n_truth = len(truth)
    aps = []
    for thr in thresholds:
        results = []
        per = {}
        for d in dets:
            if d[0] == model:
                per.setdefault(d[1], []).append(d)
        for key, ds in per.items():
            matched = set()
            for d in sorted(ds, key=lambda d: (-d[7], d[2])):
                best = None
                for t in by_img.get(key, []):
                    if t[1] in matched:
                        continue
                    v = iou(t[2:6], d[3:7])
                    if v > 0 and v >= thr and (best is None or v > best[0] or (v == best[0] and t[1] < best[1])):
                        best = (v, t[1])
                if best:
                    matched.add(best[1])
                results.append((d[7], key, d[2], best is not None))
        results.sort(key=lambda r: (-r[0], r[1], r[2]))
        tp = fp = 0
        pts = []
        for r in results:
            tp += r[3]
            fp += not r[3]
            pts.append((tp / n_truth, tp / (tp + fp)))
        ip = [max([p for rc, p in pts if rc >= k / 100 - 1e-12] or [0.0]) for k in range(101)]
        aps.append(sum(ip) / 101)
    return aps[0], sum(aps) / len(aps)


def test_average_precision_matches_direct_computation(spark):
    truth, dets = _random_scene(3, n_images=8)
    t, d = spark.createDataFrame(truth, TRUTH), spark.createDataFrame(dets, DETS)
    thresholds = [round(0.5 + 0.05 * i, 2) for i in range(10)]
    got = {r.model: r for r in average_precision(t, d, ["m1", "m2"], thresholds).collect()}
    for m in ("m1", "m2"):
        m50, m5095 = _ap_direct(truth, dets, m, thresholds)
        assert got[m].map50 == pytest.approx(m50, abs=1e-12)
        assert got[m].map50_95 == pytest.approx(m5095, abs=1e-12)


def test_average_precision_on_a_grid_is_the_same(spark):
    truth, dets = _random_scene(4, n_images=6)
    # Two files of one image, whose detections have the same numbers.
    dets += [(m, k, d, x1 + 1, y1, x2 + 1, y2, 0.5) for m, k, d, x1, y1, x2, y2, _ in dets if k == "k1"]
    t, d = spark.createDataFrame(truth, TRUTH), spark.createDataFrame(dets, DETS)
    plain, grid = (sorted(tuple(r) for r in average_precision(t, d, ["m1", "m2"], cell=cell).collect()) for cell in (None, 64.0))
    assert plain == grid and plain[0][1] > 0
