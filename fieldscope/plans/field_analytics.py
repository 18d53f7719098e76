"""Field analytics jobs over a folder of tables.

Flow: uploads and production detections → suppressed per-image head counts →
per field (or flight, or day) uniformity, health, yield and revenue.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscope.functions.numeric import round_half_up
from fieldscope.functions.pictures import open_picture
from fieldscope.operators import agronomy, ingest, uploads
from fieldscope.operators.imaging import Detector, PictureReader, detect_files
from fieldscope.operators.suppression import nms
from fieldscope.session import new_work_dir, path_exists, stage_table
from fieldscope.sinks.tables import write_table
from fieldscope.sources.tables import Tables


def _counted(t: Tables, *models: str) -> DataFrame:
    """Ingested detections of the given models that can count as heads (conf > 0.45).

    Both conditions are applied before the de-duplication, so only those
    rows are shuffled.
    """
    return ingest.ingest_detections(t.detections, where=F.col("model").isin(*models) & (F.col("conf") > 0.45))


def suppress_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Greedy NMS (conf > 0.45, IoU 0.5) of every model's ingested detections per image."""
    t = Tables(spark, root)
    return nms(ingest.ingest_detections(t.detections, where=F.col("conf") > 0.45), iou_threshold=0.5, conf_min=0.45)


def detection_counts(spark: SparkSession, root: str) -> DataFrame:
    """Production-model head count of every uploaded image, 0 when it has no detections."""
    t = Tables(spark, root)
    counts = agronomy.detection_counts(t.flight_images, _counted(t, agronomy.PRODUCTION_MODEL))
    return counts.select("image_path", "field_id", "flight_id", "n")


def field_constants(spark: SparkSession, root: str) -> DataFrame:
    """Region preset with registry overrides for every registered or uploading field."""
    t = Tables(spark, root)
    return agronomy.field_constants(spark, t.fields, t.flight_images)


def field_uniformity(spark: SparkSession, root: str) -> DataFrame:
    """Per field: images, mean head count and coefficient of variation."""
    t = Tables(spark, root)
    counts = agronomy.detection_counts(t.flight_images, _counted(t, agronomy.PRODUCTION_MODEL))
    return agronomy.field_uniformity(counts).select("field_id", "n_images", "mean_count", "cv")


def _report(spark: SparkSession, root: str, by) -> DataFrame:
    t = Tables(spark, root)
    counts = agronomy.detection_counts(t.flight_images, _counted(t, agronomy.PRODUCTION_MODEL))
    constants = agronomy.field_constants(spark, t.fields, t.flight_images)
    return agronomy.field_report(counts, constants, by=by)


def field_report(spark: SparkSession, root: str) -> DataFrame:
    """Per field: images, head counts, uniformity, health, yield and revenue per hectare."""
    return _report(spark, root, ("field_id",))


def run_field_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compute the field report and store it as a table at ``out`` (default: a new folder in the shared folder)."""
    out = out or new_work_dir(spark, "field-report")
    write_table(field_report(spark, root), out)
    return spark.read.parquet(out)


def flight_report(spark: SparkSession, root: str) -> DataFrame:
    """The field report per upload batch (flight), each with its field's constants."""
    return _report(spark, root, ("field_id", "flight_id")).select(
        "flight_id", "field_id", *agronomy.REPORT_COLUMNS)


def daily_field_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per field and UTC capture date: images, head counts, mean and CV."""
    t = Tables(spark, root)
    counts = agronomy.detection_counts(t.flight_images, _counted(t, agronomy.PRODUCTION_MODEL))
    return agronomy.daily_counts(counts)


def shadow_gap_by_field(spark: SparkSession, root: str) -> DataFrame:
    """Per field, shadow minus production head counts on the uploads the shadow model saw."""
    t = Tables(spark, root)
    return agronomy.shadow_gap(t.flight_images, t.detections,
                               _counted(t, agronomy.PRODUCTION_MODEL, agronomy.SHADOW_MODEL))


def ingest_flight_images(spark: SparkSession, root: str) -> DataFrame:
    """Uploads of registered fields, one row per image, with the upload delay."""
    t = Tables(spark, root)
    return ingest.ingest_flight_images(t.flight_images, t.fields)


def run_ingest_flight_images(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the validated uploads at ``out/uploads`` and the refused ones at ``out/quarantine``."""
    out = out or new_work_dir(spark, "ingest-flight-images")
    t = Tables(spark, root)
    write_table(ingest.flight_image_quarantine(t.flight_images, t.fields), f"{out}/quarantine")
    write_table(ingest.ingest_flight_images(t.flight_images, t.fields), f"{out}/uploads")
    return spark.read.parquet(f"{out}/uploads")


def audit_models(spark: SparkSession, root: str, a: str = "tuned_s1024_e35",
                 b: str = "tuned_s1024_r2", conf: float = 0.25) -> DataFrame:
    """Side-by-side counts and mean confidences of two models on every image either ran on."""
    t = Tables(spark, root)
    seen = (t.detections.where(F.col("model").isin(a, b))
            .groupBy("image_path").agg(F.max("field_id").alias("field_id")))
    det = ingest.ingest_detections(t.detections, where=F.col("model").isin(a, b) & (F.col("conf") > conf))
    c = F.col("conf").cast("decimal(18,4)")
    stats = det.groupBy("image_path").agg(
        F.count(F.when(F.col("model") == a, 1)).alias("n_a"),
        F.count(F.when(F.col("model") == b, 1)).alias("n_b"),
        F.avg(F.when(F.col("model") == a, c)).alias("_ma"),
        F.avg(F.when(F.col("model") == b, c)).alias("_mb"),
    )
    return (seen.join(stats, "image_path", "left")
            .select("image_path", "field_id",
                    F.coalesce("n_a", F.lit(0)).cast("bigint").alias("n_a"),
                    F.coalesce("n_b", F.lit(0)).cast("bigint").alias("n_b"),
                    round_half_up(F.col("_ma"), 4).cast("double").alias("mean_conf_a"),
                    round_half_up(F.col("_mb"), 4).cast("double").alias("mean_conf_b"))
            .withColumn("diff", (F.col("n_b") - F.col("n_a")).cast("bigint")))


def flight_image_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Uploads refused because their field is not in the registry."""
    t = Tables(spark, root)
    return ingest.flight_image_quarantine(t.flight_images, t.fields)


def field_report_display(spark: SparkSession, root: str) -> DataFrame:
    """The field report with its display forms and the advice of each health band."""
    return agronomy.display_report(field_report(spark, root))


def _counts(t: Tables) -> DataFrame:
    return agronomy.detection_counts(t.flight_images, _counted(t, agronomy.PRODUCTION_MODEL))


def field_report_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The field report per field and capture week (Monday to Sunday, UTC), stored at ``out``.

    Without ``out`` the table goes to a new folder in the shared folder.
    """
    t = Tables(spark, root)
    counts = _counts(t).withColumn("week_start", uploads.week_start(F.col("captured_at")))
    constants = agronomy.field_constants(spark, t.fields, t.flight_images)
    out = out or new_work_dir(spark, "field-report-history")
    write_table(agronomy.field_report(counts, constants, by=("field_id", "week_start")), out)
    return spark.read.parquet(out)


def duplicate_uploads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Uploads that repeat an earlier picture, with both head counts, stored at ``out``.

    Reports can leave these paths out. Without ``out`` the table goes to a new
    folder in the shared folder.
    """
    t = Tables(spark, root)
    repeated = stage_table(uploads.repeated_pictures(t.flight_images, t.upload_digests), "repeated-pictures")
    counts = stage_table(_counts(t).select("image_path", "n"), "head-counts")
    out = out or new_work_dir(spark, "duplicate-uploads")
    write_table(repeated.join(counts, "image_path").join(counts.toDF("original_path", "original_n"), "original_path")
                .select("image_path", "field_id", "original_path", "original_field_id", "n", "original_n"), out)
    return spark.read.parquet(out)


def model_drift(spark: SparkSession, root: str) -> DataFrame:
    """Mean head count and confidence per model and week on field uploads, jumps over 10 % flagged."""
    t = Tables(spark, root)
    return uploads.weekly_drift(t.flight_images, t.detections, suppress_duplicates(spark, root))


def scout_targets(spark: SparkSession, root: str) -> DataFrame:
    """Where to look in patchy fields: images far below the mean head count of an uneven flight."""
    return uploads.thin_spots(stage_table(_counts(Tables(spark, root)), "head-counts"))


def analyze_upload_files(spark: SparkSession, flight_images: DataFrame, fields: DataFrame, folder: str, out: str,
                         model_factory: Callable[[], Detector], open_picture: PictureReader = open_picture) -> DataFrame:
    """From uploaded picture files to a report per flight: decode, detect heads, suppress repeated boxes, count and report.

    The picture of an upload is ``folder/<image_path>``. ``out/report`` gets the
    report, ``out/failures`` every picture that gave no result, with the reason. Such pictures count as
    ``n_failed`` and enter no other figure; a flight without any other has no means.
    """
    uploaded = ingest.distinct_flight_images(flight_images)
    files = uploaded.select(F.col("image_path").alias("path"), F.concat(F.lit(folder.rstrip("/") + "/"), "image_path").alias("location"))
    found = detect_files(files, model_factory, open_picture, conf=0.45, iou=0.5).groupBy(F.col("path").alias("image_path")).agg(
        F.count("det_idx").alias("n"), F.max(F.when(F.col("status").startswith("failed"), F.col("status"))).alias("reason"))
    # Detection is the costly part: it runs once, and its counts are stored.
    counts = stage_table(uploaded.join(found, "image_path"), "upload-counts")
    write_table(counts.where("reason is not null").select("image_path", "field_id", "flight_id", "reason"), f"{out}/failures")

    flight = ["field_id", "flight_id"]
    constants = agronomy.field_constants(spark, fields, flight_images)
    report = agronomy.field_report(counts.where("reason is null"), constants, by=flight).drop("region", "currency")
    each = counts.groupBy(*flight).agg(F.count_if(F.col("reason").isNotNull()).alias("n_failed"))
    figures = ["n_images", "total_count", "mean_count", "cv", "health", "yield_t_ha", "revenue_per_ha"]
    write_table(each.join(report, flight, "left").join(constants.select("field_id", "region", "currency"), "field_id", "left")
                .na.fill(0, ["n_images", "total_count"]).select(*flight, "region", "n_failed", *figures, "currency"), f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def detect_new_uploads(spark: SparkSession, flight_images: DataFrame, folder: str, store: str, batch: str,
                       model_factory: Callable[[], Detector], open_picture: PictureReader = open_picture) -> DataFrame:
    """Run the detector on uploads without a stored result and add theirs to ``store``; returns the status of every stored picture.

    ``store/detections`` holds the boxes of any confidence, ``store/status`` one row per picture:
    ``image_path``, ``field_id``, ``status`` (``detected`` or ``failed``), ``n_boxes``, ``reason``. Results are
    stored by ``batch``, boxes first: a run stopped between the two starts over under
    the same name and replaces its own boxes, so none is lost or repeated.
    """
    uploaded = ingest.distinct_flight_images(flight_images).select("image_path", "field_id")
    if path_exists(spark, f"{store}/status"):
        uploaded = uploaded.join(spark.read.parquet(f"{store}/status").hint("merge"), "image_path", "left_anti")
    # Pictures grow without limit: both sides are sorted, and none is collected to be sent to every task.
    uploaded = uploaded.hint("merge")
    files = uploaded.select(F.col("image_path").alias("path"), F.concat(F.lit(folder.rstrip("/") + "/"), "image_path").alias("location"))
    found = stage_table(detect_files(files, model_factory, open_picture, conf=0.0, iou=None).withColumnRenamed("path", "image_path")
                        .join(uploaded, "image_path"), "new-detections").withColumn("batch", F.lit(batch))
    write_table(found.where("status = 'ok'").drop("status"), f"{store}/detections", partition_by=("batch",))
    failed = F.max(F.when(F.col("status").startswith("failed"), F.col("status")))
    status = found.groupBy("batch", "image_path", "field_id").agg(F.count("det_idx").alias("n"), failed.alias("reason"))
    write_table(status.select("batch", "image_path", "field_id", F.when(F.col("reason").isNull(), "detected").otherwise("failed").alias("status"),
                              F.when(F.col("reason").isNull(), F.col("n")).alias("n_boxes"), "reason"), f"{store}/status", partition_by=("batch",))
    return spark.read.parquet(f"{store}/status")


def yield_margin(spark: SparkSession, root: str, wanted_pct: float = 5.0) -> DataFrame:
    """Per flight, the 95 % interval of the yield estimate from the spread of its counts, and the pictures needed for ``wanted_pct``.

    One picture, or none with heads, says nothing about the spread: the interval is null.
    """
    counts = stage_table(_counts(Tables(spark, root)), "head-counts")
    t = Tables(spark, root)
    report = agronomy.field_report(counts, agronomy.field_constants(spark, t.fields, t.flight_images), by=("field_id", "flight_id"))
    spread = counts.groupBy("field_id", "flight_id").agg(F.stddev_samp("n").alias("s"))
    # Relative half-width for one picture; it falls with the root of their number.
    one = F.when((F.col("n_images") > 1) & (F.col("mean_count") > 0), 100 * 1.96 * F.col("s") / F.col("mean_count"))
    rows = report.join(spread, ["field_id", "flight_id"]).withColumn("one", one).withColumn("margin_pct", F.col("one") / F.sqrt("n_images"))
    return rows.select("field_id", "flight_id", "n_images", "mean_count", "yield_t_ha", "margin_pct",
                       F.when(F.col("margin_pct").isNotNull(), F.greatest(F.col("yield_t_ha") * (1 - F.col("margin_pct") / 100), F.lit(0.0))).alias("yield_low"),
                       (F.col("yield_t_ha") * (1 + F.col("margin_pct") / 100)).alias("yield_high"),
                       F.when(F.col("one").isNotNull(), F.greatest(F.ceil((F.col("one") / wanted_pct) ** 2), F.lit(2))).cast("long").alias("images_needed"))
