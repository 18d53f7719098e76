"""Readers for files that annotation and evaluation tools write: COCO documents,
manifests, result tables and training logs. All take any path that Spark reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscope.sources.folders import read_text_files

COCO_SCHEMA = ("images array<struct<id: bigint, file_name: string, width: int, height: int>>, "
               "annotations array<struct<id: bigint, image_id: bigint, bbox: array<double>>>")

MANIFEST_SCHEMA = ("image_id string, coco_image_id bigint, source string, path string, width int, height int, "
                   "bbox_count int, boxes string")

# Headers of the two result tables, which share a file name in practice.
RESULT_SCHEMAS = {
    "images": ("Image_Name string, Total_Ground_Truth bigint, True_Positives bigint, False_Positives bigint, "
               "False_Negatives bigint, Avg_Confidence double"),
    "boxes": ("Image_Name string, Box_Index int, True_Width double, True_Height double, Area double, "
              "Aspect_Ratio double, Mean_Luminance double"),
}


def _stem(name: str) -> Column:
    """A file's name without its extension; Spark gives names as in a URL, but with plain plus signs."""
    return F.regexp_replace(F.url_decode(F.replace(F.col(name), F.lit("+"), F.lit("%2B"))), r"\.[^.]*$", "")


def read_coco(spark: SparkSession, root: str) -> DataFrame:
    """``source, images, annotations`` of every ``<source>.json`` in ``root``.

    A document without one of the lists has null there; the dataset jobs skip it.
    """
    docs = spark.read.schema(COCO_SCHEMA).option("multiLine", True).option("pathGlobFilter", "*.json").json(root)
    return docs.select("*", "_metadata.file_name").select(_stem("file_name").alias("source"), "images", "annotations")


def _read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """CSV files in which an empty value is null and ``""`` is empty text; values keep blanks and line breaks."""
    return spark.read.csv(path, schema=schema, header=True, escape='"', enforceSchema=False, multiLine=True, lineSep="\n",
                          nullValue="\0", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """An image manifest or one of its splits, boxes as JSON text."""
    return _read_csv(spark, path, MANIFEST_SCHEMA)


def read_results(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Stored results per image (``kind`` "images") or per error box ("boxes").

    A file with the header of the other kind raises an error.
    """
    return _read_csv(spark, path, RESULT_SCHEMAS[kind])


# Columns of a training log, with the trainer's own names for them and their types.
LOG_COLUMNS = {
    "epoch": ("epoch", "int"),
    "train_box_loss": ("train/box_loss", "double"),
    "train_cls_loss": ("train/cls_loss", "double"),
    "train_dfl_loss": ("train/dfl_loss", "double"),
    "precision": ("metrics/precision(B)", "double"),
    "recall": ("metrics/recall(B)", "double"),
    "map50": ("metrics/mAP50(B)", "double"),
    "map50_95": ("metrics/mAP50-95(B)", "double"),
    "val_box_loss": ("val/box_loss", "double"),
    "val_cls_loss": ("val/cls_loss", "double"),
    "val_dfl_loss": ("val/dfl_loss", "double"),
    "lr": ("lr/pg0", "double"),
    "logged_at": ("logged_at", "timestamp"),
}


def read_training_log(spark: SparkSession, path: str) -> DataFrame:
    """All epochs of the runs under ``path``, one ``<run_id>/<name>.csv`` each, in the columns of ``LOG_COLUMNS``.

    Each file's own header says where its columns are, by the names here or by
    the trainer's; names and values may be padded. ``run_id`` is the file's folder below
    ``path``. Empty values, values that are no numbers and columns that a file lacks are null.
    """
    def cells(line: Column) -> Column:
        return F.transform(F.split(line, ",", -1), lambda cell: F.trim(cell, F.lit(' \t"')))

    lines = F.filter(F.split("content", "\r?\n", -1), lambda line: F.trim(line) != "")
    logs = read_text_files(spark, path, "*.csv").select(F.regexp_replace("path", "/?[^/]*$", "").alias("run_id"), lines.alias("lines"))
    rows = logs.where(F.size("lines") > 0).select("run_id", cells(F.get("lines", F.lit(0))).alias("header"), F.explode(F.slice("lines", F.lit(2), F.size("lines"))).alias("line"))
    values = rows.select("run_id", "header", cells(F.col("line")).alias("cells"))
    return values.select("run_id", *[F.coalesce(*[F.get("cells", F.array_position("header", F.lit(n)).cast("int") - 1) for n in {name, own}]).try_cast(kind).alias(name)
                                     for name, (own, kind) in LOG_COLUMNS.items()])
