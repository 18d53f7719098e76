"""Box algebra: IoU, conversions, label lines and crop windows."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldscope.functions.boxes import coco_to_yolo, crop_window, iou, yolo_label_line, yolo_to_corners
from fieldscope.functions.keys import extension, image_key, strip_suffix


def _iou_rows(spark, pairs):
    df = spark.createDataFrame([tuple(float(v) for v in (*a, *b)) for a, b in pairs], "ax1 double, ay1 double, ax2 double, ay2 double, "
                               "bx1 double, by1 double, bx2 double, by2 double")
    a = tuple(F.col(c) for c in ("ax1", "ay1", "ax2", "ay2"))
    b = tuple(F.col(c) for c in ("bx1", "by1", "bx2", "by2"))
    return [r[0] for r in df.select(iou(a, b)).collect()]


def test_identical_boxes_have_iou_one(spark):
    assert _iou_rows(spark, [((10, 10, 50, 50), (10, 10, 50, 50))]) == [1.0]


def test_hand_worked_iou(spark):
    got = _iou_rows(spark, [((10, 10, 50, 50), (30, 30, 70, 70)),
                            ((10, 10, 50, 50), (50, 10, 90, 50)),
                            ((10, 10, 50, 50), (10, 10, 50, 30)),
                            ((5, 5, 5, 5), (5, 5, 5, 5))])
    assert math.isclose(got[0], 1 / 7)
    assert got[1] == 0.0  # touching boxes do not overlap
    assert got[2] == 0.5
    assert got[3] == 0.0  # empty union gives 0, not NaN


coords = st.floats(min_value=-50, max_value=1100, allow_nan=False, allow_infinity=False)
sizes = st.floats(min_value=0, max_value=300, allow_nan=False, allow_infinity=False)
box = st.tuples(coords, coords, sizes, sizes).map(lambda t: (t[0], t[1], t[0] + t[2], t[1] + t[3]))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(box, box), min_size=1, max_size=30))
def test_iou_symmetric_and_bounded(spark, pairs):
    forward = _iou_rows(spark, pairs)
    backward = _iou_rows(spark, [(b, a) for a, b in pairs])
    for f, b in zip(forward, backward):
        assert 0.0 <= f <= 1.0
        assert math.isclose(f, b, rel_tol=1e-12, abs_tol=1e-15)


def test_coco_to_yolo_label_line(spark):
    df = spark.createDataFrame([(0.0, 0.0, 16.0, 8.0)], "x double, y double, w double, h double")
    xc, yc, wn, hn = coco_to_yolo(F.col("x"), F.col("y"), F.col("w"), F.col("h"))
    line = df.select(yolo_label_line(xc, yc, wn, hn)).first()[0]
    assert line == "0 0.007812 0.003906 0.015625 0.007812"


def test_yolo_round_trip(spark):
    df = spark.createDataFrame([(100.0, 200.0, 40.0, 60.0)], "x double, y double, w double, h double")
    xc, yc, wn, hn = coco_to_yolo(F.col("x"), F.col("y"), F.col("w"), F.col("h"))
    x1, y1, x2, y2 = yolo_to_corners(xc, yc, wn, hn)
    r = df.select(x1, y1, x2, y2).first()
    assert [round(v, 9) for v in r] == [100.0, 200.0, 140.0, 260.0]


def test_crop_window_example(spark):
    df = spark.createDataFrame([(5.7, 30.9, 1010.0, 100.2)], "x1 double, y1 double, x2 double, y2 double")
    r = df.select(*crop_window((F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")))).first()
    assert list(r) == [0, 10, 1023, 120]


def test_image_keys(spark):
    df = spark.createDataFrame([("images/val/ab.v2.PNG",), ("labels/val/6f.v2.txt",), ("x/.DS_Store",)], "p string")
    rows = df.select(image_key("p"), extension("p"), strip_suffix("p", ".txt")).collect()
    assert rows[0][0] == "ab.v2" and rows[0][1] == "png"
    assert rows[1][2] == "6f.v2"
    assert rows[2][1] == "ds_store"


def test_boxes_without_area_overlap_nothing(spark):
    from fieldscope.functions.boxes import overlaps

    df = spark.createDataFrame([(0.0, 0.0, 10.0, 10.0, 5.0, 2.0, 5.0, 8.0), (0.0, 0.0, 10.0, 10.0, 5.0, 2.0, 6.0, 8.0)],
                               [f"{b}{c}" for b in "ab" for c in ("x1", "y1", "x2", "y2")])
    boxes = [tuple(F.col(f"{b}{c}") for c in ("x1", "y1", "x2", "y2")) for b in "ab"]
    assert [r[0] for r in df.select(overlaps(*boxes)).collect()] == [False, True]


def test_boxes_without_area_overlap_nothing(spark):
    """Also where they lie inside another box, on either side."""
    from fieldscope.functions.boxes import overlaps

    flat, wide = (5.0, 2.0, 5.0, 8.0), (0.0, 0.0, 10.0, 10.0)
    pairs = [(flat, wide), (wide, flat), (flat, flat), (wide, wide), (wide, (10.0, 0.0, 20.0, 10.0)), (wide, (9.0, 9.0, 20.0, 20.0))]
    df = spark.createDataFrame([a + b for a, b in pairs], [f"{b}{c}" for b in "ab" for c in ("x1", "y1", "x2", "y2")])
    boxes = [tuple(F.col(f"{b}{c}") for c in ("x1", "y1", "x2", "y2")) for b in "ab"]
    assert [r[0] for r in df.select(overlaps(*boxes)).collect()] == [False, False, False, True, False, True]
