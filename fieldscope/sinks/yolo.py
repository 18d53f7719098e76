"""YOLO dataset layout: ``images/<split>/``, ``labels/<split>/`` and a descriptor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldscope.sinks.files import write_files
from fieldscope.sources.folders import list_files


def descriptor_text(root: str, names: tuple[str, ...] = ("wheat_head",)) -> str:
    """Dataset descriptor naming the three splits and the classes."""
    lines = [f"path: {root}", "train: images/train", "val: images/val", "test: images/test",
             f"nc: {len(names)}", "names:"]
    lines += [f"  {i}: {n}" for i, n in enumerate(names)]
    return "\n".join(lines) + "\n"


def first_of_each_name(rows: DataFrame, name: str, order: Column) -> tuple[DataFrame, DataFrame]:
    """The first row of each ``name`` by ``order``, a unique key, and all others."""
    first = rows.groupBy(F.col(name).alias("_name")).agg(F.min(order).alias("_first"))
    marked = rows.join(first, F.col(name) == F.col("_name")).withColumn("_kept", order == F.col("_first"))
    return tuple(marked.where(kept).select(rows.columns) for kept in ("_kept", "not _kept"))


def write_yolo_dataset(labels: DataFrame, out: str, image_root: str | None = None) -> DataFrame:
    """Write label files, the descriptor and, from ``image_root``, the pictures, all at once.

    ``labels`` has ``source``, ``coco_image_id``, ``label_path``, ``image_path``,
    ``content`` and the manifest ``path`` of the picture (relative to ``image_root``).
    Returns what was left out: ``source``, ``coco_image_id``, ``path`` and
    ``problem``. Where images of several sources share a name, the first
    source's labels and picture are written (``name taken``); labels whose picture is not
    found are written without it (``picture missing``).
    """
    written, taken = first_of_each_name(labels, "label_path", F.struct("source", "coco_image_id"))
    key = ["source", "coco_image_id"]
    left_out = taken.select(*key, F.col("label_path").alias("path"), F.lit("name taken").alias("problem"))
    files = written.select(F.col("label_path").alias("path"), F.encode(F.coalesce("content", F.lit("")), "UTF-8").alias("content"),
                           F.lit(None).cast("string").alias("origin"))
    if image_root:
        found = list_files(labels.sparkSession, image_root).select("path", F.col("location").alias("origin"))
        pictures, second = first_of_each_name(written.select(*key, "path", "image_path"), "image_path", F.struct(*key))
        placed = pictures.join(found, "path", "left")
        files = files.union(placed.where("origin is not null").select("image_path", F.lit(None).cast("binary"), "origin"))
        left_out = (left_out.union(second.select(*key, "image_path", F.lit("name taken")))
                    .union(placed.where("origin is null").select(*key, "path", F.lit("picture missing"))))
    descriptor = labels.sparkSession.range(1).select(F.lit("data.yaml"), F.encode(F.lit(descriptor_text(out)), "UTF-8"), F.lit(None).cast("string"))
    write_files(files.union(descriptor), out)
    return left_out
