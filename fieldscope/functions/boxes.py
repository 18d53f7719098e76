"""Box algebra as Spark column expressions.

Three encodings are used by detection data:

* COCO: ``[x_min, y_min, w, h]`` in pixels;
* corners: ``x1, y1, x2, y2`` in pixels, origin top-left;
* YOLO: ``class xc yc w h``, each divided by the image size.

Every function here is a built-in expression, so it stays inside
whole-stage code generation and can be used in join conditions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Box = Sequence[Column]


def corners(prefix: str = "", df_alias: str | None = None) -> tuple[Column, Column, Column, Column]:
    """The four corner columns ``<prefix>x1 .. <prefix>y2``, optionally qualified."""
    q = f"{df_alias}." if df_alias else ""
    return tuple(F.col(f"{q}{prefix}{n}") for n in ("x1", "y1", "x2", "y2"))


def box_area(b: Box) -> Column:
    """``(x2 - x1) * (y2 - y1)``."""
    x1, y1, x2, y2 = b
    return (x2 - x1) * (y2 - y1)


def intersection(a: Box, b: Box) -> Column:
    """Area of the overlap of two corner boxes, 0 when they only touch or lie apart."""
    w = F.greatest(F.least(a[2], b[2]) - F.greatest(a[0], b[0]), F.lit(0.0))
    h = F.greatest(F.least(a[3], b[3]) - F.greatest(a[1], b[1]), F.lit(0.0))
    return w * h


def iou(a: Box, b: Box) -> Column:
    """Intersection over union on continuous coordinates (no +1 pixel).

    An empty union (two zero-area boxes) gives 0 rather than NaN.
    """
    inter = intersection(a, b)
    union = box_area(a) + box_area(b) - inter
    return F.when(union > 0, inter / union).otherwise(F.lit(0.0))


def overlaps(a: Box, b: Box) -> Column:
    """True when two corner boxes share an area (positive intersection).

    Stated as single comparisons, the first of which rules out most boxes that lie apart.
    """
    return ((a[0] < b[2]) & (b[0] < a[2]) & (a[1] < b[3]) & (b[1] < a[3])
            & (a[0] < a[2]) & (b[0] < b[2]) & (a[1] < a[3]) & (b[1] < b[3]))


def coco_to_corners(x: Column, y: Column, w: Column, h: Column) -> tuple[Column, Column, Column, Column]:
    """``(x, y, x + w, y + h)``."""
    return x, y, x + w, y + h


def coco_to_yolo(x: Column, y: Column, w: Column, h: Column,
                 width: Column | float = 1024.0, height: Column | float = 1024.0
                 ) -> tuple[Column, Column, Column, Column]:
    """Normalised centre and size ``(xc, yc, wn, hn)``, unclipped."""
    W = width if isinstance(width, Column) else F.lit(float(width))
    H = height if isinstance(height, Column) else F.lit(float(height))
    return (x + w / 2) / W, (y + h / 2) / H, w / W, h / H


def yolo_to_corners(xc: Column, yc: Column, w: Column, h: Column,
                    width: Column | float = 1024.0, height: Column | float = 1024.0
                    ) -> tuple[Column, Column, Column, Column]:
    """Scale normalised values to pixels, then centre minus and plus half the size."""
    W = width if isinstance(width, Column) else F.lit(float(width))
    H = height if isinstance(height, Column) else F.lit(float(height))
    cx, cy, pw, ph = xc * W, yc * H, w * W, h * H
    return cx - pw / 2, cy - ph / 2, cx + pw / 2, cy + ph / 2


def yolo_label_line(xc: Column, yc: Column, wn: Column, hn: Column, cls: int = 0) -> Column:
    """``'<cls> xc yc w h'`` with each value rounded half to even at 6 decimals.

    Rounding with ``bround`` before formatting makes exact ties such as
    8/1024 print as ``0.007812``, as a correctly rounding formatter would.
    """
    parts = [F.format_string("%.6f", F.bround(v, 6)) for v in (xc, yc, wn, hn)]
    return F.concat_ws(" ", F.lit(str(cls)), *parts)


def crop_window(b: Box, width: Column | float = 1024.0, height: Column | float = 1024.0,
                pad: float = 20.0) -> tuple[Column, Column, Column, Column]:
    """Padded window clamped to ``[0, W - 1] x [0, H - 1]`` and truncated to ints.

    The window holds columns ``wx1 <= x < wx2`` and rows ``wy1 <= y < wy2``.
    """
    W = width if isinstance(width, Column) else F.lit(float(width))
    H = height if isinstance(height, Column) else F.lit(float(height))

    def clamp(v: Column, hi: Column) -> Column:
        return F.floor(F.greatest(F.lit(0.0), F.least(v, hi - 1))).cast("int")

    x1, y1, x2, y2 = b
    return clamp(x1 - pad, W), clamp(y1 - pad, H), clamp(x2 + pad, W), clamp(y2 + pad, H)
