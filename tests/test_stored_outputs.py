"""What the jobs store, read back: equal to what they return, and the same after a second run."""

import os

import pytest
from fieldscope.plans import dataset_prep, evaluation, field_analytics


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def _rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


TABLES = [
    (dataset_prep.run_build_manifest, {"manifest": dataset_prep.build_manifest, "sources": dataset_prep.coco_source_audit}),
    (dataset_prep.run_ingest_labels, {"truth": dataset_prep.ingest_labels, "quarantine": dataset_prep.label_quarantine}),
    (dataset_prep.run_ingest_detections, {"detections": dataset_prep.ingest_detections, "quarantine": dataset_prep.detection_quarantine}),
    (field_analytics.run_ingest_flight_images, {"uploads": field_analytics.ingest_flight_images, "quarantine": field_analytics.flight_image_quarantine}),
    (field_analytics.run_field_report, {"": field_analytics.field_report}),
    (evaluation.run_evaluate_images, {"image_eval": evaluation.evaluate_images}),
]


@pytest.mark.parametrize("job, stored", TABLES, ids=[job.__name__ for job, _ in TABLES])
def test_tables(spark, odd, tmp_path, job, stored):
    for _ in range(2):
        returned = _rows(job(spark, odd, str(tmp_path / "out")))
    expected = {name: _rows(plain(spark, odd)) for name, plain in stored.items()}
    assert returned == next(iter(expected.values()))
    assert {name: _rows(spark.read.parquet(str(tmp_path / "out" / name))) for name in stored} == expected


def _boxes(df):
    return sorted((r.model, r.kind, r.image_key, r.x1, r.y1, r.x2, r.y2) for r in df.collect())


def test_data_set(spark, odd, tmp_path):
    labels = [dataset_prep.run_export_yolo(spark, odd, str(tmp_path)) for _ in range(2)][0].collect()
    files = {str(p.relative_to(tmp_path / "dataset")): p.read_text() for p in (tmp_path / "dataset").rglob("*.txt")}
    taken = {(r.source, r.coco_image_id) for r in spark.read.parquet(str(tmp_path / "left_out")).collect()}
    assert files == {r.label_path: r.content for r in labels if (r.source, r.coco_image_id) not in taken}
    assert len(files) == len({r.label_path for r in labels})
