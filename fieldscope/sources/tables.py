"""Tables stored as Parquet, one file or folder per table under a root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Raw input tables of detection work and what each holds.
RAW_TABLES = {
    "coco_docs": "one COCO document per dataset source folder",
    "label_files": "YOLO label files of the evaluation set, whole text per file",
    "image_files": "listing of the evaluation image folder",
    "detections": "raw detector output, one row per predicted box",
    "flight_images": "field uploads, one row per uploaded image",
    "fields": "field registry with optional agronomic overrides",
    "training_epochs": "detector training logs, one row per logged epoch",
    "upload_digests": "digests of the decoded pixels of uploaded pictures",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``; the schema comes from the Parquet footer."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one root folder, each read once per instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
