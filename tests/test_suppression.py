"""Greedy non-maximum suppression against a direct Python walk."""

import random

from pyspark.sql import functions as F

from fieldscope.operators.agronomy import heads_per_image
from fieldscope.operators.ingest import ingest_detections
from fieldscope.operators.suppression import nms

SCHEMA = "model string, image_path string, det_idx int, field_id string, x1 double, y1 double, x2 double, y2 double, conf double"


def _iou(a, b):
    w = max(min(a[2], b[2]) - max(a[0], b[0]), 0.0)
    h = max(min(a[3], b[3]) - max(a[1], b[1]), 0.0)
    inter = w * h
    union = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - inter
    return inter / union if union > 0 else 0.0


def _greedy(rows, thr, conf_min):
    kept = {}
    groups = {}
    for r in rows:
        if r[8] > conf_min:
            groups.setdefault((r[0], r[1]), []).append(r)
    for key, rs in groups.items():
        rs.sort(key=lambda r: (-r[8], r[2]))
        k = []
        for r in rs:
            if all(_iou(q[4:8], r[4:8]) <= thr for q in k):
                k.append(r)
        kept[key] = sorted(q[2] for q in k)
    return kept


def _kept(df):
    out = {}
    for r in df.collect():
        out.setdefault((r.model, r.image_path), []).append(r.det_idx)
    return {k: sorted(v) for k, v in out.items()}


def test_chain_keeps_first_and_third(spark):
    rows = [("m", "a.png", 0, None, 0.0, 0.0, 10.0, 10.0, 0.9),
            ("m", "a.png", 1, None, 3.0, 0.0, 13.0, 10.0, 0.8),
            ("m", "a.png", 2, None, 6.0, 0.0, 16.0, 10.0, 0.7)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert _kept(nms(df, 0.5, conf_min=None)) == {("m", "a.png"): [0, 2]}


def test_matches_direct_walk_with_ties_and_odd_rows(spark):
    rng = random.Random(7)
    rows = []
    for img in range(25):
        for i in range(rng.randint(0, 40)):
            x, y = rng.uniform(0, 200), rng.uniform(0, 200)
            w, h = rng.choice([0.0, rng.uniform(5, 60)]), rng.uniform(5, 60)
            conf = rng.choice([0.5, 0.7, round(rng.uniform(0.3, 1.0), 4)])  # repeated confidences
            rows.append(("m%d" % (img % 2), f"img{img}.png", i, None, x, y, x + w, y + h, conf))
    df = spark.createDataFrame(rows, SCHEMA)
    assert _kept(nms(df, 0.5, conf_min=0.45)) == {k: v for k, v in _greedy(rows, 0.5, 0.45).items() if v}


def test_idempotent(spark):
    rng = random.Random(3)
    rows = [("m", "a.png", i, None, x, y, x + 30, y + 30, round(rng.uniform(0.5, 1), 3))
            for i, (x, y) in enumerate((rng.uniform(0, 100), rng.uniform(0, 100)) for _ in range(60))]
    once = nms(spark.createDataFrame(rows, SCHEMA), 0.5, conf_min=None)
    twice = nms(once, 0.5, conf_min=None)
    assert _kept(once) == _kept(twice)
    top = max(rows, key=lambda r: (r[8], -r[2]))
    assert top[2] in _kept(once)[("m", "a.png")]
    assert once.where(F.col("det_idx") < 0).count() == 0


def test_head_counts_sort_no_repeated_rows(spark):
    """Repeated rows are dropped by hash; text carried along would have them sorted."""
    rows = spark.createDataFrame([("m", "a.png", 0, None, 0.0, 0.0, 10.0, 10.0, 0.9)] * 2, SCHEMA).selectExpr(
        "*", "0L label", "timestamp'2026-07-01' inferred_at")
    heads = heads_per_image(ingest_detections(rows), "m")
    assert "SortAggregate" not in heads._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in heads.collect()] == [("a.png", 1)]
