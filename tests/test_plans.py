"""Physical plan checks: no cartesian products, no Python stages outside pixel
jobs, filters and column pruning reaching the scans."""

import os

import pytest

from fieldscope.plans import dataset_prep, evaluation, field_analytics, forensics

NO_PYTHON = [evaluation.evaluate_images, evaluation.iou_pairs, evaluation.average_precision,
             evaluation.threshold_sweep, field_analytics.field_report, field_analytics.suppress_duplicates,
             dataset_prep.train_val_split, dataset_prep.build_manifest, forensics.error_histograms]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NO_PYTHON, ids=lambda j: j.__name__)
def test_no_cartesian_or_python(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "MapInPandas", "FlatMapGroupsInPandas"):
        assert bad not in plan, bad


def test_field_report_pushes_filters_and_prunes(spark, data_dir):
    plan = _plan(field_analytics.field_report(spark, os.path.join(data_dir, "sf0.001")))
    assert "EqualTo(model,tuned_s1024_e35)" in plan and "GreaterThan(conf,0.45)" in plan
    assert "inferred_at" not in plan and "label:" not in plan


def test_evaluation_reads_only_evaluation_rows(spark, data_dir):
    plan = _plan(evaluation.evaluate_images(spark, os.path.join(data_dir, "sf0.001")))
    assert "IsNull(field_id)" in plan
