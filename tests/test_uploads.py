"""Season history, repeated pictures, drifting models and scouting targets."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from fieldscope.operators import uploads
from fieldscope.plans import evaluation, field_analytics

FLIGHTS = ("image_path string, flight_id bigint, field_id string, captured_at timestamp, uploaded_at timestamp, "
           "width int, height int, size_bytes bigint")
UTC = dt.timezone.utc


def _upload(path, captured, uploaded=None, width=10):
    return (path, 1, "f", captured, uploaded or captured, width, 10, 5)


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_weeks_add_up_to_the_field_report(spark, odd):
    weeks = defaultdict(lambda: [0, 0])
    for r in field_analytics.field_report_history(spark, odd).collect():
        assert r.week_start.weekday() == 0
        weeks[r.field_id][0] += r.n_images
        weeks[r.field_id][1] += r.total_count
    assert weeks == {r.field_id: [r.n_images, r.total_count] for r in field_analytics.field_report(spark, odd).collect()}


def test_repeated_pictures(spark):
    day = [dt.datetime(2026, 5, d, tzinfo=UTC) for d in range(1, 5)]
    sent = [_upload("late", day[2]), _upload("b", day[1]), _upload("a", day[1]), _upload("a", day[1]),
            _upload("wide", day[0], width=11), _upload("none", day[0]), _upload("unhashed", day[0])]
    digests = [("late", "AB"), ("b", "ab"), ("a", "aB"), ("wide", "ab"), ("none", None), ("gone", "ab")]
    found = uploads.repeated_pictures(spark.createDataFrame(sent, FLIGHTS),
                                      spark.createDataFrame(digests, "image_path string, pixel_digest string"))
    assert sorted((r.image_path, r.original_path) for r in found.collect()) == [("b", "a"), ("late", "a")]


def test_drift_is_flagged_only_beyond_the_tolerance(spark):
    """Weekly head counts 10, 11 (exactly 10 % more), 13, 0 and 0 at an even confidence."""
    counts = [10, 11, 13, 0, 0]
    start = dt.datetime(2026, 5, 10, 23, 59, 59, tzinfo=UTC)  # a Sunday
    sent = [_upload(f"p{i}", start + dt.timedelta(days=7 * i)) for i in range(5)]
    heads = [("m", f"p{i}", 0.5) for i, n in enumerate(counts) for _ in range(n)]
    rows = uploads.weekly_drift(spark.createDataFrame(sent, FLIGHTS),
                                spark.createDataFrame([("m", f"p{i}") for i in range(5)], "model string, image_path string"),
                                spark.createDataFrame(heads, "model string, image_path string, conf double")).collect()
    rows.sort(key=lambda r: r.week_start)
    assert rows[0].week_start == dt.date(2026, 5, 4)
    assert [r.mean_count for r in rows] == counts
    assert [r.mean_conf for r in rows] == [0.5, 0.5, 0.5, None, None]
    assert [r.flagged for r in rows] == [False, False, True, True, False]


def test_thin_spots(spark):
    rows = [(f"i{n}", "f", 1, None, n) for n in (80, 10, 60)] + [(f"j{n}", "f", 2, None, n) for n in (50, 51)]
    counts = spark.createDataFrame(rows, "image_path string, field_id string, flight_id long, captured_at timestamp, n long")
    spot, = uploads.thin_spots(counts).collect()
    assert (spot.image_path, spot.mean_count, spot["rank"]) == ("i10", 50.0, 1)
    assert spot.deficit_pct == pytest.approx(80)


def test_jobs_on_odd_tables(spark, odd):
    """No picture stays twice; reviewed labels are those that every model misses."""
    counts = {r.image_path: r.n for r in field_analytics.detection_counts(spark, odd).collect()}
    for r in field_analytics.duplicate_uploads(spark, odd).collect():
        assert (r.n, r.original_n) == (counts[r.image_path], counts[r.original_path])
    assert all(r.n == counts[r.image_path] for r in field_analytics.scout_targets(spark, odd).collect())
    review = evaluation.annotation_review(spark, odd).collect()
    missed = defaultdict(set)
    for r in evaluation.false_negatives(spark, odd, 0.1).collect():
        missed[r.image_key, r.box_idx].add(r.model)
    models = set().union(*missed.values())
    assert ({(r.image_key, r.idx) for r in review if r.kind == "doubtful_label"}
            == {k for k, m in missed.items() if m == models})
    false = {(r.image_key, r.det_idx) for r in evaluation.classify_false_positives(spark, odd).collect()
             if r.model == evaluation.CANDIDATE_MODEL}
    assert {(r.image_key, r.idx) for r in review if r.kind == "missing_label"} <= false
