"""Round trips through stored files: error maps, YOLO layout, keyed merges."""

import json
import os

from pyspark.sql import functions as F

from fieldscope.operators import datasets, forensics
from fieldscope.sinks.yolo import write_yolo_dataset


def _errors(spark):
    misses = spark.createDataFrame(
        [("m", "k1", 3, 1.0, 2.0, 3.0, 4.0, 0.2), ("m", "k1", 1, 5.0, 6.0, 7.0, 8.0, 0.0)],
        "model string, image_key string, box_idx int, x1 double, y1 double, x2 double, y2 double, best_iou double")
    fps = spark.createDataFrame(
        [("m", "k2", 7, 1.5, 2.5, 3.5, 4.5, 0.4321, 0.0, "hallucination")],
        "model string, image_key string, det_idx int, x1 double, y1 double, x2 double, y2 double, conf double, "
        "max_iou double, error_type string")
    files = spark.createDataFrame([("k1", 'images/val/k"1.png'), ("k2", "images/val/k2.jpg")],
                                  "image_key string, image_path string")
    return forensics.error_box_maps(misses, fps, files)


def test_bad_entries_are_dropped(spark):
    maps = spark.createDataFrame([("m", "FN", "a/b.png", "[[1,2,3,4],[1,2,3],null]"),
                                  ("m", "FP", "a/c.png", '[{"box":[1,2,3,4]},{"box":[1,2]}]')],
                                 "model string, kind string, image_path string, entries string")
    rows = sorted((r.kind, r.idx, r.conf, r.max_iou) for r in forensics.read_error_entries(maps).collect())
    assert rows == [("FN", 0, 0.0, None), ("FP", 0, 0.0, None)]


def test_yolo_export_is_restartable(spark, tmp_out):
    docs = spark.createDataFrame(
        [("s", [(0, "a.png", 1024, 1024), (1, "b.png", 1024, 1024)], [(5, 0, [0.0, 0.0, 16.0, 8.0], 1, 1.0, 0)])],
        "source string, images array<struct<id bigint, file_name string, width int, height int>>, "
        "annotations array<struct<id bigint, image_id bigint, bbox array<double>, category_id int, area double, "
        "iscrowd int>>")
    m = datasets.build_manifest(docs).withColumn("split", F.lit("val"))
    labels = datasets.yolo_labels(m, datasets.parse_boxes(m)).join(m.select("source", "coco_image_id", "path"),
                                                                   ["source", "coco_image_id"])
    out = os.path.join(tmp_out, "yolo")
    write_yolo_dataset(labels, out)
    os.remove(os.path.join(out, "labels/val/a.txt"))
    write_yolo_dataset(labels, out)
    names = sorted(os.listdir(os.path.join(out, "labels/val")))
    assert names == ["a.txt", "b.txt"]
    assert open(os.path.join(out, "labels/val/a.txt")).read() == "0 0.007812 0.003906 0.015625 0.007812\n"
    assert open(os.path.join(out, "labels/val/b.txt")).read() == ""
    assert "nc: 1" in open(os.path.join(out, "data.yaml")).read()
