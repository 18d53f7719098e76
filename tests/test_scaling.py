"""Steps that have to grow no faster than their input: what is shuffled, collected and opened."""

import os
import re

import numpy as np
import pytest

from fieldscope.functions.pictures import WindowMeans, png_bytes
from fieldscope.operators import ingest, matching
from fieldscope.plans import evaluation
from fieldscope.session import stage_table, task_count

PICTURE = np.arange(60 * 80).reshape(60, 80, 1).astype(np.uint8)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_matching_shuffles_by_image_only(spark, data_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = _plan(evaluation.evaluate_images(spark, os.path.join(data_dir, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    keys = [re.sub("#[0-9]+", "", k) for k in re.findall(r"hashpartitioning\(([^)]*)\)", plan)]
    assert any(k.startswith("image_key, ") for k in keys)
    assert not [k for k in keys if "image_key" in k and ("det_idx" in k or "box_idx" in k or "cx" in k)]


def test_small_windows_are_added_up_alone():
    means = WindowMeans(PICTURE)
    few = [np.array(v) for v in ([0, 70], [0, 50], [10, 99], [10, 99])]
    assert means(*few).tolist() == [PICTURE[:10, :10].mean(), PICTURE[50:, 70:].mean()] and means.sums is None
    many = [np.repeat(v, 20) for v in (0, 0, 80, 60)]
    assert means(*many).tolist() == [PICTURE.mean()] * 20 and means.sums is not None


def _tasks_of_python(df):
    """Number of tasks that the last Python step of ``df`` runs in."""
    return df.rdd.getNumPartitions()


def test_stored_matches_spare_the_raw_detections(spark, data_dir, monkeypatch):
    plans = {}

    def stage(df, name):
        plans[name] = _plan(df)
        return stage_table(df, name)

    monkeypatch.setattr(matching, "stage_table", stage)
    evaluation.EvaluationSet(spark, os.path.join(data_dir, "sf0.001"), materialize=True).image_eval()
    assert "detections.parquet" in plans["detection-matches"] and "detections.parquet" not in plans["truth-matches"]
    assert "label_files.parquet" in plans["truth"] and "label_files.parquet" not in plans["detection-matches"] + plans["truth-matches"]
    assert re.search(r"best_iou#\d+ > 0.0", plans["truth-matches"])


def test_truth_is_stored_once_for_all_models(spark, monkeypatch):
    stored = {}

    def stage(df, name):
        stored[name] = stage_table(df, name)
        return stored[name]

    monkeypatch.setattr(matching, "stage_table", stage)
    truth = spark.createDataFrame([("a", 0, 0.0, 0.0, 10.0, 10.0), ("a", 1, 50.0, 0.0, 60.0, 10.0)], "image_key string, box_idx int, x1 double, y1 double, x2 double, y2 double")
    found = truth.where("box_idx = 0").selectExpr("'m' model", "image_key", "0 det_idx", "x1", "y1", "x2", "y2", "0.9D conf")
    scored = matching.Evaluation(truth, found, truth.select("image_key"), ["m", "silent"], materialize=True)
    assert sorted((r.model, r.box_idx, r.best_iou) for r in scored.truth_by_model().collect()) == [("m", 0, 1.0), ("m", 1, 0.0), ("silent", 0, 0.0), ("silent", 1, 0.0)]
    assert stored["truth-matches"].count() == 2


def test_average_precision_matches_where_the_boxes_are(spark, data_dir, monkeypatch):
    plans = {}

    def stage(df, name):
        plans[name] = _plan(df)
        return stage_table(df, name)

    monkeypatch.setattr(matching, "stage_table", stage)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        evaluation.average_precision(spark, os.path.join(data_dir, "sf0.001"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    keys = [re.sub("#[0-9]+", "", k) for k in re.findall(r"hashpartitioning\(([^)]*)\)", plans["outcomes"])]
    assert any(k.startswith("image_key, ") for k in keys)
    assert not [k for k in keys if "det_idx" in k or "model" in k]


def test_matching_keeps_its_tasks_however_small_the_boxes(spark):
    """By the size of the boxes, all images would be matched in one task."""
    rows = spark.range(100).selectExpr("'m' model", "concat('a/', id, '.png') image_path", "0 det_idx", "'f' field_id", "0D x1", "0D y1", "9D x2", "9D y2", "0.9D conf", "0L label",
                                       "timestamp'2026-07-01' inferred_at")
    found = ingest.ingest_detections(rows, by_image=True)
    assert found.rdd.getNumPartitions() == task_count(rows) and found.count() == 100


def test_truth_matching_keeps_its_tasks(spark):
    boxes = spark.range(100).selectExpr("concat('a', id) image_key", "0 box_idx", "0D x1", "0D y1", "9D x2", "9D y2")
    found = boxes.selectExpr("'m' model", "image_key", "0 det_idx", "x1", "y1", "x2", "y2", "0.9D conf")
    stored = []
    run = matching.Evaluation(boxes, found, boxes, ["m"], materialize=True)
    run._keep = lambda df, name: stored.append((name, df.rdd.getNumPartitions())) or stage_table(df, name)
    assert run.truth_by_model().where("best_iou = 1").count() == 100
    assert dict(stored)["truth-matches"] == task_count(boxes)
