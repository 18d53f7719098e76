"""Training-log and monitoring jobs: best epochs, approximate dashboards and augmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscope.operators import augment, ingest, training
from fieldscope.sources.tables import Tables

DECILES = [round(0.1 * k, 1) for k in range(1, 10)]


def training_log_clean(spark: SparkSession, root: str) -> DataFrame:
    """Training log with the last logged row of every run and epoch."""
    return training.clean_training_log(Tables(spark, root).training_epochs)


def best_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Best epoch of each run by mAP50-95, with its gap to mAP50 and a flag above 0.30."""
    return training.best_epoch(training_log_clean(spark, root))


def approx_confidence_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Confidence deciles per model from a mergeable quantile sketch (rank error 1/accuracy)."""
    d = ingest.ingest_detections(Tables(spark, root).detections)
    q = d.groupBy("model").agg(
        F.percentile_approx("conf", DECILES, accuracy).alias("_q"), F.count("*").alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in DECILES]).alias("q"), F.col("_q").alias("conf"))
    return q.select("model", F.inline(pairs), "n").select("model", "q", "conf", "n")


def approx_field_images(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """Raw detection rows (exact) and distinct images (HyperLogLog++) per field."""
    d = Tables(spark, root).detections.where(F.col("field_id").isNotNull())
    return d.groupBy("field_id").agg(F.count("*").alias("n_rows"),
                                     F.approx_count_distinct("image_path", rsd).alias("n_images"))


def transform_samples(spark: SparkSession, root: str) -> DataFrame:
    """Truth boxes flipped by a seeded per-image choice, with the image's brightness gain."""
    return augment.transform_boxes(ingest.ingest_labels(Tables(spark, root).label_files))
