"""Dataset preparation: manifest, box parsing, splits, targets and label text."""

import json

import pytest
from pyspark.sql import functions as F

from fieldscope.operators import datasets, training

DOCS = ("source string, images array<struct<id bigint, file_name string, width int, height int>>, "
        "annotations array<struct<id bigint, image_id bigint, bbox array<double>, category_id int, area double, "
        "iscrowd int>>")


def _docs(spark):
    # Made-up COCO documents with the usual faults: a missing file, a file
    # without annotations, repeated and orphan records, malformed boxes.
    imgs = [(0, "a.png", 1024, 1024), (1, "b.JPG", None, None), (1, "b.JPG", None, None), (2, "c.v2.png", 512, 256)]
    anns = [(10, 1, [5.0, 6.0, 7.0, 8.0], 1, 56.0, 0), (11, 0, [0.0, 0.0, 16.0, 8.0], 1, 128.0, 0),
            (12, 0, None, 1, 0.0, 0), (13, 0, [1.0, 2.0, 3.0], 1, 0.0, 0), (11, 0, [0.0, 0.0, 16.0, 8.0], 1, 128.0, 0),
            (14, 99, [1.0, 1.0, 1.0, 1.0], 1, 1.0, 0), (15, 0, [], 1, 0.0, 0), (16, 2, [0.0, 0.0, 0.0, 5.0], 1, 0.0, 0)]
    rows = [("s1", imgs, anns), ("s2", [(0, "a.png", 1024, 1024)], None), ("s3", None, None)]
    return spark.createDataFrame(rows, DOCS)


def test_audit(spark):
    rows = {r.source: r for r in datasets.coco_source_audit(_docs(spark)).collect()}
    s1 = rows["s1"]
    assert (s1.status, s1.n_images, s1.n_distinct_images, s1.n_annotations, s1.n_orphans, s1.n_bad_boxes) == (
        "ok", 4, 3, 8, 1, 3)
    assert rows["s2"].status == "not_coco" and rows["s3"].status == "no_json"
    assert rows["s3"].n_images == 0


def test_manifest_keeps_order_repeats_and_malformed_boxes(spark):
    m = {r.coco_image_id: r for r in datasets.build_manifest(_docs(spark)).collect()}
    assert set(m) == {0, 1, 2}
    a = m[0]
    assert a.image_id == "a" and a.path == "s1/a.png" and a.bbox_count == 5
    assert json.loads(a.boxes) == [[0, 0, 16, 8], None, [1, 2, 3], [0, 0, 16, 8], []]
    assert m[1].image_id == "b" and m[1].width is None and json.loads(m[1].boxes) == [[5, 6, 7, 8]]
    assert m[2].image_id == "c.v2"


def test_parse_boxes(spark):
    manifest = spark.createDataFrame(
        [("s", 1, "i1", "[[1,2,3,4],null,[],[1,2,3],[5,6,7,8]]"), ("s", 2, "i2", "[9, 8, 7, 6]"),
         ("s", 3, "i3", "not json"), ("s", 4, "i4", "[]"), ("s", 5, "i5", "[[0,0,-1,2]]")],
        "source string, coco_image_id bigint, image_id string, boxes string")
    rows = [(r.coco_image_id, r.box_idx, r.x, r.w) for r in datasets.parse_boxes(manifest).collect()]
    assert sorted(rows) == [(1, 0, 1.0, 3.0), (1, 1, 5.0, 7.0), (2, 0, 9.0, 7.0), (5, 0, 0.0, -1.0)]


def test_annotation_geometry(spark):
    g = {r.annotation_id: r for r in datasets.annotation_geometry(_docs(spark)).collect()}
    assert set(g) == {10, 11, 16}
    assert g[11].label_line == "0 0.007812 0.003906 0.015625 0.007812"
    assert g[10].xc == pytest.approx(8.5 / 1024)  # null size counts as 1024
    assert g[16].wn == 0.0 and g[16].hn == pytest.approx(5 / 256)


def _manifest(spark, sizes, partitions=4):
    rows = [(f"src{s}", i, f"img{s}_{i}") for s, n in enumerate(sizes) for i in range(n)]
    return spark.createDataFrame(rows, "source string, coco_image_id bigint, image_id string").repartition(partitions)


def test_split_sizes_and_disjointness(spark):
    sizes = [700, 512, 488, 600, 300, 422, 400]
    assert sum(sizes) == 3422
    m = _manifest(spark, sizes)
    strat = datasets.stratified_split(m)
    final = datasets.group_split(strat)
    counts = {r.split: r["count"] for r in final.groupBy("split").count().collect()}
    assert counts == {"test": 685, "val": 548, "train": 2189}
    per = {r.source: r["count"] for r in strat.where("split = 'test'").groupBy("source").count().collect()}
    total = 685
    for s, n in enumerate(sizes):
        assert abs(per[f"src{s}"] - total * n / 3422) < 1
    again = datasets.group_split(datasets.stratified_split(_manifest(spark, sizes, partitions=9)))
    a = sorted((r.source, r.coco_image_id, r.split) for r in final.collect())
    b = sorted((r.source, r.coco_image_id, r.split) for r in again.collect())
    assert a == b


def test_group_split_keeps_shared_ids_together(spark):
    rows = [("s", i, f"id{i // 2}", "train") for i in range(40)] + [("s", 100, "t", "test")]
    df = spark.createDataFrame(rows, "source string, coco_image_id bigint, image_id string, split string")
    out = datasets.group_split(df)
    per_id = out.groupBy("image_id").agg(F.countDistinct("split").alias("n")).where("n > 1").count()
    assert per_id == 0
    assert out.where("split = 'val'").select("image_id").distinct().count() == 4
    assert out.where("image_id = 't'").first().split == "test"


def test_training_targets_have_empty_arrays_without_boxes(spark):
    m = datasets.build_manifest(_docs(spark))
    t = {r.coco_image_id: r for r in datasets.training_targets(m, datasets.parse_boxes(m)).collect()}
    assert [r.idx for r in sorted(t.values(), key=lambda r: r.coco_image_id)] == [0, 1, 2]
    assert t[0].boxes == [[0.0, 0.0, 16.0, 8.0], [0.0, 0.0, 16.0, 8.0]] and t[0].labels == [1, 1]
    assert t[0].area == [128.0, 128.0] and t[0].iscrowd == [0, 0]
    empty = spark.createDataFrame([("s", 7, "x", "s/x.png", 10, 10, 0, "[]")],
                                  "source string, coco_image_id bigint, image_id string, path string, "
                                  "width int, height int, bbox_count int, boxes string")
    e = datasets.training_targets(empty, datasets.parse_boxes(empty)).first()
    assert (e.boxes, e.labels, e.area, e.iscrowd) == ([], [], [], [])


def test_yolo_label_text(spark):
    m = datasets.build_manifest(_docs(spark)).withColumn("split", F.lit("train"))
    labels = {r.coco_image_id: r for r in datasets.yolo_labels(m, datasets.parse_boxes(m)).collect()}
    a = labels[0]
    assert a.label_path == "labels/train/a.txt" and a.image_path == "images/train/a.png"
    assert a.content == "0 0.007812 0.003906 0.015625 0.007812\n" * 2 and a.n_lines == 2


def test_best_epoch_example(spark):
    rows = [("r", 1, 0.90, 0.50, 1), ("r", 2, 0.95, 0.569, 2), ("r", 3, 0.96, 0.569, 3),
            ("r", 4, float("nan"), float("nan"), 4), ("r", 5, None, None, 5), ("q", 1, None, None, 1)]
    df = spark.createDataFrame(rows, "run_id string, epoch int, map50 double, map50_95 double, t int").withColumn(
        "logged_at", F.timestamp_seconds("t")).drop("t")
    best = training.best_epoch(training.clean_training_log(df)).collect()
    assert len(best) == 1
    b = best[0]
    assert (b.best_epoch, b.flagged) == (2, True) and b.gap == pytest.approx(0.381)


def test_clean_log_keeps_last_logged(spark):
    rows = [("r", 1, 0.1, 10), ("r", 1, 0.2, 20), ("r", 2, 0.3, 15)]
    df = spark.createDataFrame(rows, "run_id string, epoch int, map50_95 double, t int").withColumn(
        "logged_at", F.timestamp_seconds("t")).drop("t")
    got = sorted((r.epoch, r.map50_95) for r in training.clean_training_log(df).collect())
    assert got == [(1, 0.2), (2, 0.3)]
