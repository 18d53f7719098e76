"""File readers, on small files made up for the tests."""

import json

import pytest

from fieldscope.operators import datasets, training
from fieldscope.sources import files


def test_result_tables(spark, tmp_path):
    path = tmp_path / "results.csv"
    path.write_text("Image_Name,Total_Ground_Truth,True_Positives,False_Positives,False_Negatives,Avg_Confidence\n"
                    "a.png,5,4,1,1,0.75\nb.png,0,0,0,0,\n")
    rows = files.read_results(spark, str(path), "images").orderBy("Image_Name").collect()
    assert [tuple(r) for r in rows] == [("a.png", 5, 4, 1, 1, 0.75), ("b.png", 0, 0, 0, 0, None)]
    with pytest.raises(Exception, match="CSV header"):
        files.read_results(spark, str(path), "boxes").collect()


def test_training_log(spark, tmp_path):
    run = tmp_path / "run_a"
    run.mkdir()
    (run / "results.csv").write_text("   epoch,  metrics/mAP50(B),   metrics/mAP50-95(B)\n"
                                     "  1,  0.5,  0.25\n  2,  0.9,  0.5\n  3,  0.8,  nan\n")
    log = files.read_training_log(spark, str(tmp_path))
    best = training.best_epoch(log).collect()
    assert [(r["run_id"], r["best_epoch"], r["map50"], r["flagged"]) for r in best] == [("run_a", 2, 0.9, True)]


def test_training_logs_with_columns_in_any_order(spark, tmp_path):
    logs = {"runs/a/results.csv": "  epoch, metrics/mAP50(B), metrics/mAP50-95(B), logged_at\n 1, 0.5, 0.1234567890123456, 2026-05-01T00:00:00.000001Z\n\n 2,, nan,\n",
            "runs/b/results.csv": "map50_95  ,map50  ,   epoch,unknown\r\n0.25,0.75,1,x\r\n0.5,oops,1,y\r\n", "runs/c/results.csv": ""}
    for name, text in logs.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(text)
    log = files.read_training_log(spark, str(tmp_path)).selectExpr("run_id", "epoch", "map50", "map50_95", "lr", "unix_micros(logged_at) % 1000000 as micros")
    assert sorted((str(tuple(r)) for r in log.collect())) == [
        "('runs/a', 1, 0.5, 0.1234567890123456, None, 1)", "('runs/a', 2, None, nan, None, None)",
        "('runs/b', 1, 0.75, 0.25, None, None)", "('runs/b', 1, None, 0.5, None, None)"]


def test_dataset_files_round_trip(spark, tmp_path):
    from fieldscope.plans import dataset_prep

    (tmp_path / "in").mkdir()
    for k, source in enumerate(["north, 1+2%20", "süd"]):
        images = [{"id": i, "file_name": f' {i} "x"\n.png', "width": None if i % 2 else 64, "height": 32} for i in range(5 + k)]
        boxes = [{"id": 5, "image_id": 1, "bbox": [1, 2, 3.5, 4]}, {"id": 6, "image_id": 1, "bbox": None}, {"id": 7, "image_id": 0, "bbox": [1]}]
        (tmp_path / "in" / f"{source}.json").write_text(json.dumps({"images": images, "annotations": boxes}))
    (tmp_path / "in/empty.json").write_text(json.dumps({"images": []}))
    rows = dataset_prep.prepare_dataset_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    manifest = datasets.build_manifest(files.read_coco(spark, str(tmp_path / "in")))
    assert sorted(map(str, rows.drop("split").collect())) == sorted(map(str, manifest.collect())) and manifest.count() == 11
    assert rows.where("split = 'test'").count() == 3
    assert {r["source"]: r["status"] for r in spark.read.parquet(str(tmp_path / "out/sources")).collect()} == {"north, 1+2%20": "ok", "süd": "ok", "empty": "not_coco"}
