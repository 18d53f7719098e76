"""Error forensics: misses and false positives as boxes with geometry,
crop windows, brightness and summaries.

Error rows carry ``model, kind, image_key, idx`` where ``kind`` is ``FN``
(a missed truth box) or ``FP`` (a false detection) and ``idx`` is the box's
position among the image's errors of that kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, StringType, StructField, StructType)

from fieldscope.functions.boxes import crop_window
from fieldscope.functions.keys import image_key
from fieldscope.functions.numeric import round_half_up

ERROR_KEY = ["model", "kind", "image_key", "idx"]


def index_errors(misses: DataFrame, false_pos: DataFrame) -> DataFrame:
    """Stack misses (``kind`` FN, source index ``box_idx``) and false positives
    (``kind`` FP, source index ``det_idx``) and number each image's errors
    of a kind in source order, from 0."""
    fn = misses.select("model", F.lit("FN").alias("kind"), "image_key", F.col("box_idx").alias("src_idx"),
                       "x1", "y1", "x2", "y2", F.lit(None).cast("double").alias("conf"),
                       F.col("best_iou").alias("max_iou"), F.lit(None).cast("string").alias("error_type"))
    fp = false_pos.select("model", F.lit("FP").alias("kind"), "image_key", F.col("det_idx").alias("src_idx"),
                          "x1", "y1", "x2", "y2", "conf", "max_iou", "error_type")
    w = Window.partitionBy("model", "kind", "image_key").orderBy("src_idx")
    return fn.unionByName(fp).withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def box_geometry(errors: DataFrame) -> DataFrame:
    """Width, height, area (2 decimals), aspect (4 decimals, 0 when h ≤ 0),
    centre, log10 area (null when not positive) and a validity flag."""
    w = F.col("x2") - F.col("x1")
    h = F.col("y2") - F.col("y1")
    raw_area = w * h
    return errors.select(
        *ERROR_KEY,
        w.alias("w"), h.alias("h"),
        round_half_up(raw_area, 2).alias("area"),
        F.when(h <= 0, F.lit(0.0)).otherwise(round_half_up(w / h, 4)).alias("aspect"),
        ((F.col("x1") + F.col("x2")) / 2).alias("cx"),
        ((F.col("y1") + F.col("y2")) / 2).alias("cy"),
        F.when(raw_area > 0, F.log10(raw_area)).alias("log_area"),
        ((w > 0) & (h > 0)).alias("valid"),
    )


def crop_windows(errors: DataFrame, width: float = 1024.0, height: float = 1024.0, pad: float = 20.0) -> DataFrame:
    """Padded, clamped pixel window of every error box; empty windows are dropped."""
    wx1, wy1, wx2, wy2 = crop_window((F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")), width, height, pad)
    return (errors.select(*ERROR_KEY, wx1.alias("wx1"), wy1.alias("wy1"), wx2.alias("wx2"), wy2.alias("wy2"))
            .where((F.col("wx2") > F.col("wx1")) & (F.col("wy2") > F.col("wy1"))))


def error_features(geometry: DataFrame, luminance: DataFrame) -> DataFrame:
    """Geometry and brightness of each error box; boxes without a window are dropped."""
    tag = F.when(F.col("kind") == "FN", "Missed").otherwise("Hallucination")
    return geometry.join(luminance, ERROR_KEY).withColumn("tag", tag)


def feature_summary(features: DataFrame) -> DataFrame:
    """Per model and kind over valid boxes: count, area range and mean, brightness min and mean."""
    return (features.where("valid").groupBy("model", "kind").agg(
        F.count("*").alias("n"), F.min("area").alias("min_area"), F.avg("area").alias("mean_area"),
        F.max("area").alias("max_area"), F.min("luminance").alias("min_luminance"),
        F.avg("luminance").alias("mean_luminance")))


def risk_zones(features: DataFrame, imgsz: int = 640, stride: int = 32, canvas: int = 1024,
               small_area: float = 1024.0, dark_below: float = 80.0,
               mid_tone: tuple[float, float] = (100.0, 140.0)) -> DataFrame:
    """Counts of small, dark, small-and-dark and mid-tone error boxes, and their
    mean footprint in cells of the detector's feature grid."""
    small = F.col("area") < small_area
    dark = F.col("luminance") < dark_below
    mid = (F.col("luminance") >= mid_tone[0]) & (F.col("luminance") <= mid_tone[1])
    footprint = F.col("area") * (imgsz / canvas) ** 2 / stride ** 2
    return (features.where("valid").groupBy("model", "kind").agg(
        F.count("*").alias("n"), F.count_if(small).alias("n_small"), F.count_if(dark).alias("n_dark"),
        F.count_if(small & dark).alias("n_small_dark"), F.count_if(mid).alias("n_mid_tone"),
        F.avg(footprint).alias("mean_footprint")))


# ----------------------------------------------------------------- error maps

def error_box_maps(misses: DataFrame, false_pos: DataFrame, image_files: DataFrame) -> DataFrame:
    """Errors grouped under their image path, one row per model, kind and image.

    ``image_files`` has ``image_key, image_path`` (the preferred file of a
    key). Misses become ``[[x1, y1, x2, y2], ...]`` in box order; false
    positives ``[{"box": [...], "conf": c, "type": t, "max_iou": m}, ...]``
    in detection order. Images without errors are left out.
    """
    box = F.array("x1", "y1", "x2", "y2")
    fn = (misses.groupBy("model", "image_key")
          .agg(F.sort_array(F.collect_list(F.struct("box_idx", box.alias("b")))).alias("_l"))
          .select("model", F.lit("FN").alias("kind"), "image_key", F.size("_l").cast("bigint").alias("n_errors"),
                  F.to_json(F.transform("_l", lambda e: e["b"])).alias("entries")))
    fp_entry = F.struct(box.alias("box"), F.col("conf").alias("conf"), F.col("error_type").alias("type"),
                        F.col("max_iou").alias("max_iou"))
    fp = (false_pos.groupBy("model", "image_key")
          .agg(F.sort_array(F.collect_list(F.struct("det_idx", fp_entry.alias("e")))).alias("_l"))
          .select("model", F.lit("FP").alias("kind"), "image_key", F.size("_l").cast("bigint").alias("n_errors"),
                  F.to_json(F.transform("_l", lambda e: e["e"])).alias("entries")))
    return (fn.unionByName(fp).join(image_files.select("image_key", "image_path"), "image_key", "left")
            .select("model", "kind", "image_key", "image_path", "n_errors", "entries"))


def error_map_lines(maps: DataFrame) -> DataFrame:
    """One JSON text line per image: a single-entry map from image path to its entries.

    The lines of one model and kind together form that model's error map;
    writing them partitioned by model and kind keeps each map distributed.
    """
    quoted = F.regexp_replace(F.to_json(F.array("image_path")), r"^\[|\]$", "")
    text = F.concat(F.lit("{"), quoted, F.lit(":"), F.col("entries"), F.lit("}"))
    return maps.where(F.col("image_path").isNotNull()).select("model", "kind", text.alias("value"))


FP_ENTRY = StructType([
    StructField("box", ArrayType(DoubleType())),
    StructField("conf", DoubleType()),
    StructField("type", StringType()),
    StructField("max_iou", DoubleType()),
])


def read_error_entries(maps: DataFrame) -> DataFrame:
    """One row per entry of stored error maps (``model, kind, image_path, entries``).

    An entry is either a bare box or an object with ``box``, ``conf``,
    ``type`` and ``max_iou``; missing confidence reads as 0 and missing type
    and IoU as null. Entries whose box is not four numbers are dropped;
    ``idx`` is the entry's position in its array.
    """
    raw = F.from_json(F.col("entries"), ArrayType(StringType()))
    rows = maps.select("model", "kind", "image_path", F.posexplode(raw).alias("idx", "e"))
    is_obj = F.trim(F.col("e")).startswith("{")
    obj = F.from_json(F.col("e"), FP_ENTRY)
    bare = F.from_json(F.col("e"), ArrayType(DoubleType()))
    b = F.when(is_obj, obj["box"]).otherwise(bare)
    ok = (F.size(b) == 4) & F.forall(b, lambda v: v.isNotNull())
    return (rows.withColumn("_b", b).withColumn("_o", F.when(is_obj, obj))
            .where(F.coalesce(ok, F.lit(False)))
            .select("model", "kind", "image_path", image_key("image_path").alias("image_key"),
                    F.col("idx").cast("int"),
                    F.col("_b")[0].alias("x1"), F.col("_b")[1].alias("y1"),
                    F.col("_b")[2].alias("x2"), F.col("_b")[3].alias("y2"),
                    F.coalesce(F.col("_o.conf"), F.lit(0.0)).alias("conf"),
                    F.col("_o.max_iou").alias("max_iou"), F.col("_o.type").alias("error_type")))
