"""Error forensics jobs: where, how large and how bright the misses and false
positives of each model are.

Misses are truth boxes with best IoU below 0.5 and false positives are
detections (conf > 0.25) with best IoU below 0.5, from the evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscope.operators import forensics, ingest, stats
from fieldscope.plans.evaluation import EvaluationSet, group_quartiles_conf_fp
from fieldscope.session import new_work_dir, stage_table
from fieldscope.sinks.error_maps import read_error_maps, write_error_maps
from fieldscope.sinks.gallery import read_gallery, write_gallery
from fieldscope.sinks.tables import write_table


def _errors(es: EvaluationSet) -> DataFrame:
    return forensics.index_errors(es.misses(0.5), es.false_positives())


def error_rows(spark: SparkSession, root: str) -> DataFrame:
    """Indexed error boxes of every model with corners, confidence and type."""
    return _errors(EvaluationSet(spark, root, materialize=True))


def index_errors(spark: SparkSession, root: str) -> DataFrame:
    """Position of each error box among its image's errors of the same kind."""
    return error_rows(spark, root).select("model", "kind", "image_key", "src_idx", "idx")


def error_box_geometry(spark: SparkSession, root: str) -> DataFrame:
    """Size, shape and position of every error box."""
    return forensics.box_geometry(error_rows(spark, root))


def crop_windows(spark: SparkSession, root: str) -> DataFrame:
    """Padded, clamped pixel window of every error box (empty windows dropped)."""
    return forensics.crop_windows(error_rows(spark, root))


def error_box_maps(spark: SparkSession, root: str) -> DataFrame:
    """Per model, kind and image: the error boxes as JSON under the image's file path."""
    es = EvaluationSet(spark, root, materialize=True)
    return forensics.error_box_maps(es.misses(0.5), es.false_positives(),
                                    ingest.preferred_image_file(es.image_files))


def run_error_box_maps(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one JSON map per model and kind under ``out`` (default: a new folder in the shared folder)."""
    maps = stage_table(error_box_maps(spark, root), "error-maps")
    write_error_maps(maps, out or new_work_dir(spark, "error-box-maps"))
    return maps


def read_error_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Error maps read back to one row per error box (confidence 0 where absent)."""
    return forensics.read_error_entries(error_box_maps(spark, root))


def error_heatmap(spark: SparkSession, root: str, cell: float = 64.0) -> DataFrame:
    """Counts of valid error-box centres per 64-pixel cell of the 1024 canvas."""
    g = error_box_geometry(spark, root).where("valid")
    return stats.grid_counts(g, ["model", "kind"], "cx", "cy", cell=cell, cells=int(1024 // cell))


def error_histograms(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """30-bin histograms of error area and aspect per model and kind, and of
    per-image false positives and misses per model (kind 'image')."""
    es = EvaluationSet(spark, root, materialize=True)
    g = forensics.box_geometry(_errors(es)).where("valid")
    ev = es.image_eval()
    parts = []
    for var in ("area", "aspect"):
        s = g.select("model", "kind", F.lit(var).alias("variable"), F.col(var).alias("v"))
        parts.append(s)
    for var in ("fp", "fn"):
        parts.append(ev.select("model", F.lit("image").alias("kind"), F.lit(var).alias("variable"),
                               F.col(var).cast("double").alias("v")))
    series = parts[0]
    for p in parts[1:]:
        series = series.unionByName(p)
    return stats.histogram(series, ["model", "kind", "variable"], "v", bins)


def group_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Range and quartiles of image confidence and FP counts per model, and of error area per kind."""
    es = EvaluationSet(spark, root, materialize=True)
    head = group_quartiles_conf_fp(es).withColumn("kind", F.lit(None).cast("string"))
    g = forensics.box_geometry(_errors(es)).where("valid")
    area = stats.group_quartiles(g, ["model", "kind"], "area").withColumn("variable", F.lit("area"))
    cols = ["variable", "model", "kind", "n", "min_v", "q1", "median", "q3", "max_v"]
    return head.select(*cols).unionByName(area.select(*cols))


def cap_outliers(spark: SparkSession, root: str, q: float = 0.99) -> DataFrame:
    """Error areas clipped per model at the larger kind's 99th percentile."""
    g = error_box_geometry(spark, root).where("valid")
    c = stats.cap_outliers(g, ["model"], ["kind"], "area", q)
    return c.select("model", "kind", "image_key", "idx", "area", "cap", "area_capped")


def density_1d(spark: SparkSession, root: str) -> DataFrame:
    """Kernel density of per-image mean confidence (zeros excluded) per model, 200 grid points."""
    ev = EvaluationSet(spark, root, materialize=True).image_eval().where(F.col("avg_conf") > 0)
    return stats.density_1d(ev, ["model"], "avg_conf", grid=200, cut=3.0)


def write_error_gallery(spark: SparkSession, maps: str, pictures: str, out: str) -> DataFrame:
    """Cut the errors of stored maps out of their pictures below ``pictures`` and read the stored crops back.

    Crops go to ``out/crops``, the pictures that could not be read, with the
    number of errors they lack a crop for, to the table ``out/skipped``.
    """
    errors = forensics.read_error_entries(read_error_maps(spark, maps))
    named = errors.select(*forensics.ERROR_KEY, "conf", "error_type", F.concat_ws("/", F.lit(pictures.rstrip("/")), "image_path").alias("picture"))
    skipped = write_gallery(forensics.crop_windows(errors).join(named, forensics.ERROR_KEY), f"{out}/crops")
    write_table(skipped, f"{out}/skipped")
    return read_gallery(spark, f"{out}/crops")


def error_position_density(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed map of where valid error boxes lie on the picture, per model and kind, on 64 x 64 points."""
    return stats.smoothed_positions(error_box_geometry(spark, root).where("valid"), ["model", "kind"], "cx", "cy")
