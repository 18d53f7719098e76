"""Dataset preparation jobs: COCO documents → manifest → splits → YOLO labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscope.functions.boxes import yolo_label_line
from fieldscope.functions.keys import strip_suffix
from fieldscope.operators import datasets, imaging, ingest
from fieldscope.session import new_work_dir, stage_table
from fieldscope.sinks.files import write_files
from fieldscope.sinks.tables import write_csv, write_table
from fieldscope.sinks.yolo import write_yolo_dataset
from fieldscope.sources.files import read_coco, read_manifest
from fieldscope.sources.tables import Tables


def coco_source_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per COCO document: usable or not, repeated images, orphan annotations, malformed boxes."""
    return datasets.coco_source_audit(Tables(spark, root).coco_docs)


def build_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The image manifest of all usable COCO documents."""
    return datasets.build_manifest(Tables(spark, root).coco_docs)


def run_build_manifest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the manifest at ``out/manifest`` and the audit of every document at ``out/sources``.

    Documents whose status is not ``ok`` are left out of the manifest. Without
    ``out``, here and in the jobs below, a new folder in the shared folder is used.
    """
    out = out or new_work_dir(spark, "build-manifest")
    docs = Tables(spark, root).coco_docs
    write_table(datasets.coco_source_audit(docs), f"{out}/sources")
    write_table(datasets.build_manifest(docs), f"{out}/manifest")
    return spark.read.parquet(f"{out}/manifest")


def parse_manifest_boxes(spark: SparkSession, root: str) -> DataFrame:
    """One row per well-formed COCO box of the manifest."""
    m = datasets.build_manifest(Tables(spark, root).coco_docs)
    return datasets.parse_boxes(m).select("source", "coco_image_id", "image_id", "box_idx", "x", "y", "w", "h")


def annotation_geometry(spark: SparkSession, root: str) -> DataFrame:
    """Every well-formed annotation as pixel corners, normalised YOLO values and a label line."""
    return datasets.annotation_geometry(Tables(spark, root).coco_docs)


def _splits(spark: SparkSession, root: str):
    # The manifest feeds the split, the box parsing and the labels: stage it once.
    m = stage_table(datasets.build_manifest(Tables(spark, root).coco_docs), "manifest")
    strat = datasets.stratified_split(m)
    final = datasets.group_split(strat)
    return m, strat, final


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """80/20 train/test split of manifest images in source proportions, seed 42."""
    _, strat, _ = _splits(spark, root)
    return strat.select("source", "coco_image_id", "image_id", "split")


def train_val_split(spark: SparkSession, root: str) -> DataFrame:
    """Final train/val/test split: 20 % of the distinct training image ids become validation."""
    _, _, final = _splits(spark, root)
    return final.select("source", "coco_image_id", "image_id", "split")


def export_yolo_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label file text and target paths of every manifest image under its final split."""
    m, _, final = _splits(spark, root)
    boxes = datasets.parse_boxes(m)
    return datasets.yolo_labels(final, boxes)


def run_export_yolo(spark: SparkSession, root: str, out: str | None = None, image_root: str | None = None) -> DataFrame:
    """Write the YOLO dataset to ``out/dataset`` and what it lacks to the table ``out/left_out``; safe to rerun after a stop.

    Pictures are copied from ``image_root``, where the manifest's paths lead to them.
    """
    out = out or new_work_dir(spark, "yolo")
    m, _, final = _splits(spark, root)
    labels = stage_table(datasets.yolo_labels(final, datasets.parse_boxes(m)), "labels")
    placed = labels.join(m.select("source", "coco_image_id", "path"), ["source", "coco_image_id"])
    write_table(write_yolo_dataset(placed, f"{out}/dataset", image_root), f"{out}/left_out")
    return labels


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Images and boxes per source and overall, with mean, deviation and maximum per image."""
    return datasets.dataset_profile(datasets.build_manifest(Tables(spark, root).coco_docs))


def training_targets(spark: SparkSession, root: str) -> DataFrame:
    """Per-image detector training targets with a dense index."""
    m = datasets.build_manifest(Tables(spark, root).coco_docs)
    return datasets.training_targets(m, datasets.parse_boxes(m))


def scan_images(spark: SparkSession, root: str) -> DataFrame:
    """Evaluation image files with key, extension and emptiness flag."""
    return ingest.scan_images(Tables(spark, root).image_files)


def take_images(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` evaluation images in file-name order."""
    return ingest.take_images(Tables(spark, root).image_files, n)


def resolve_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Each label file's image file by extension priority, or missing."""
    t = Tables(spark, root)
    return ingest.resolve_image_files(t.label_files, ingest.scan_images(t.image_files))


def ingest_labels(spark: SparkSession, root: str) -> DataFrame:
    """Truth boxes of all label files in pixel corners."""
    return ingest.ingest_labels(Tables(spark, root).label_files)


def run_ingest_labels(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store truth boxes at ``out/truth`` and unparseable lines at ``out/quarantine``."""
    out = out or new_work_dir(spark, "ingest-labels")
    label_files = Tables(spark, root).label_files
    write_table(ingest.label_quarantine(label_files), f"{out}/quarantine")
    write_table(ingest.ingest_labels(label_files), f"{out}/truth")
    return spark.read.parquet(f"{out}/truth")


def label_line_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per label file: valid, blank, short, non-numeric and extra-token line counts."""
    return ingest.label_line_audit(Tables(spark, root).label_files)


def ingest_detections(spark: SparkSession, root: str) -> DataFrame:
    """Valid detections, one row per model, image and index."""
    return ingest.ingest_detections(Tables(spark, root).detections)


def run_ingest_detections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store valid detections partitioned by model at ``out/detections``, refused rows at ``out/quarantine``.

    Only the model partitions present in the input are replaced, so a rerun
    or a resumed run over the same input leaves the same table.
    """
    out = out or new_work_dir(spark, "ingest-detections")
    detections = Tables(spark, root).detections
    write_table(ingest.detection_quarantine(detections), f"{out}/quarantine")
    write_table(ingest.ingest_detections(detections), f"{out}/detections", partition_by=("model",))
    return spark.read.parquet(f"{out}/detections").select(*ingest.DETECTION_COLUMNS)


def detection_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw detections refused by ingest, one per key, with the reason."""
    return ingest.detection_quarantine(Tables(spark, root).detections)


def label_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Unparseable non-blank label lines with path, line number, text and reason."""
    return ingest.label_quarantine(Tables(spark, root).label_files)


def augment_pictures(label_files: DataFrame, pictures: str, out: str) -> DataFrame:
    """Write a flipped and brightened copy of the labelled pictures with labels that fit it.

    The picture of ``<key>.txt`` is ``pictures/<key>.png``; ``out`` gets
    ``images/<key>.png`` and ``labels/<key>.txt``, both also for pictures without boxes, all at
    once. Returns the moved boxes with the grey level under each (see
    :func:`fieldscope.operators.imaging.augmented_boxes`).
    """
    keys = label_files.select(strip_suffix("path", ".txt").alias("image_key"))
    located = F.concat(F.lit(pictures.rstrip("/") + "/"), "image_key", F.lit(".png")).alias("picture")
    boxes = stage_table(imaging.augmented_boxes(ingest.ingest_labels(label_files).select("*", located)), "augmented-boxes")
    xc, yc, w, h = (F.col("x1") + F.col("x2")) / 2, (F.col("y1") + F.col("y2")) / 2, F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    line = yolo_label_line(*(v / 1024 for v in (xc, yc, w, h)))
    lines = boxes.groupBy("image_key").agg(F.array_sort(F.collect_list(F.struct("box_idx", line.alias("line")))).alias("lines"))
    text = F.array_join(F.transform("lines", lambda x: F.concat(x["line"], F.lit("\n"))), "")
    labels = keys.join(lines, "image_key", "left").select(F.concat(F.lit("labels/"), "image_key", F.lit(".txt")).alias("path"),
                                                          F.encode(F.coalesce(text, F.lit("")), "UTF-8").alias("content"))
    copies = imaging.augmented_files(keys.select("image_key", located)).where("content is not null")
    write_files(copies.unionByName(labels), out)
    return boxes


def prepare_dataset_files(spark: SparkSession, documents: str, out: str) -> DataFrame:
    """From a folder of COCO documents to manifest and split files: all rows of the split files, with their ``split``.

    ``out`` gets ``manifest``, ``train`` and ``test`` as CSV files and
    ``sources``, a table with the audit of every document; those that are not
    usable are in no other output.
    """
    docs = read_coco(spark, documents)
    write_table(datasets.coco_source_audit(docs), f"{out}/sources")
    manifest = stage_table(datasets.build_manifest(docs), "manifest")
    write_csv(manifest, f"{out}/manifest")
    split = stage_table(datasets.stratified_split(manifest), "split")
    for part in ("train", "test"):
        write_csv(split.where(F.col("split") == part), f"{out}/{part}", datasets.MANIFEST_COLUMNS)
    train, test = (read_manifest(spark, f"{out}/{part}").withColumn("split", F.lit(part)) for part in ("train", "test"))
    return train.unionByName(test)


def attach_split(spark: SparkSession, root: str) -> DataFrame:
    """Every annotated box with its image's split and the source folder its picture is taken from.

    Pictures are stored by ``image_id``; where several sources have images of one
    ``image_id``, the first source's picture is the one that stays.
    """
    m, _, final = _splits(spark, root)
    boxes = datasets.parse_boxes(m).select("source", "coco_image_id", "image_id", "box_idx", "x", "y", "w", "h")
    first = m.where("image_id is not null").groupBy("image_id").agg(F.min("source").alias("image_source"))
    return (boxes.join(final.select("source", "coco_image_id", "split"), ["source", "coco_image_id"])
            .join(first, "image_id", "left").select(*boxes.columns, "split", F.coalesce("image_source", "source").alias("image_source")))
