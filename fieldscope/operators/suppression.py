"""Greedy non-maximum suppression per model and image.

Greedy suppression is sequential inside an image: a box that is suppressed
must not suppress others, so it cannot be written as a self anti-join. Each
image's boxes are gathered once (an image holds at most the detector's
output cap), sorted by confidence, and folded with Spark's higher-order
``aggregate``: a box joins the kept list unless it overlaps a kept box above
the threshold. The fold runs in the JVM; there is no Python stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscope.functions.boxes import iou, overlaps


def nms(detections: DataFrame, iou_threshold: float = 0.5, conf_min: float | None = 0.45,
        group_cols: Sequence[str] = ("model", "image_path"),
        carry: Sequence[str] = ("field_id",)) -> DataFrame:
    """Keep the most confident of heavily overlapping boxes.

    Boxes with ``conf > conf_min`` are ranked per group by confidence
    descending, then ``det_idx``. Walking that ranking, a box is kept unless
    its IoU with an already kept box is strictly above ``iou_threshold``.
    Returns the kept rows with ``group_cols``, ``det_idx``, ``carry``
    columns, the corners and ``conf``. Applying it to its own output changes
    nothing, and the top-ranked box of every image is kept.
    """
    d = detections
    if conf_min is not None:
        d = d.where(F.col("conf") > F.lit(conf_min))
    group_cols = list(group_cols)
    carry = [c for c in carry if c not in group_cols]
    box = F.struct(
        (-F.col("conf")).alias("neg_conf"), F.col("det_idx"),
        *[F.col(c) for c in ("x1", "y1", "x2", "y2", "conf")],
        *[F.col(c) for c in carry],
    )
    grouped = d.groupBy(*group_cols).agg(F.sort_array(F.collect_list(box)).alias("boxes"))

    def corners(s):
        return s["x1"], s["y1"], s["x2"], s["y2"]

    def near(k, b):
        close = iou(corners(k), corners(b)) > F.lit(iou_threshold)
        if iou_threshold < 0:
            return close
        # Most boxes of an image lie apart, which a few comparisons tell; only the others need their IoU.
        return overlaps(corners(k), corners(b)) & close

    empty = F.filter(F.col("boxes"), lambda b: F.lit(False))
    kept = F.aggregate(
        F.col("boxes"), empty,
        lambda acc, b: F.when(
            F.exists(acc, lambda k: near(k, b)), acc
        ).otherwise(F.concat(acc, F.array(b))),
    )
    out = grouped.select(*group_cols, F.inline(kept))
    return out.select(*group_cols, "det_idx", *carry, "x1", "y1", "x2", "y2", "conf")
