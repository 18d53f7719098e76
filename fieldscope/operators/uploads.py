"""Checks on field uploads: pictures sent twice, drifting models and thin spots in uneven flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldscope.operators.agronomy import field_uniformity, health_status
from fieldscope.operators.ingest import distinct_flight_images

MICROS_PER_DAY = 86_400_000_000


def week_start(time: Column) -> Column:
    """The Monday of the UTC week that holds ``time``, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(MICROS_PER_DAY)).cast("int")), "week")


def repeated_pictures(flight_images: DataFrame, digests: DataFrame) -> DataFrame:
    """Uploads whose picture was already sent under another path, with that first upload.

    Pictures are the same when digest (in any letter case), width and height
    are equal. The first upload is the earliest, ties by path. Uploads without
    a digest repeat nothing.
    """
    hashed = digests.where("pixel_digest is not null").select("image_path", F.lower("pixel_digest").alias("digest"))
    sent = (distinct_flight_images(flight_images).join(hashed, "image_path")
            .select("image_path", "field_id", "uploaded_at", "digest", "width", "height"))
    first = (sent.groupBy("digest", "width", "height")
             .agg(F.min(F.struct("uploaded_at", "image_path", "field_id")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    return (sent.join(first, ["digest", "width", "height"]).where("image_path <> first.image_path")
            .select("image_path", "field_id", F.col("first.image_path").alias("original_path"),
                    F.col("first.field_id").alias("original_field_id")))


def weekly_drift(flight_images: DataFrame, detections: DataFrame, heads: DataFrame,
                 tolerance_pct: int = 10) -> DataFrame:
    """Head count and confidence per model and capture week, flagged when they leave the tolerance.

    ``detections`` are raw rows and tell which uploads a model ran on;
    ``heads`` are its suppressed boxes. A week is compared with the model's
    latest earlier week, from whole sums, so a change of exactly the tolerance
    is never flagged. A week without heads has no confidence to compare.
    """
    uploads = distinct_flight_images(flight_images).select("image_path", week_start(F.col("captured_at")).alias("week_start"))
    found = heads.groupBy("model", "image_path").agg(
        F.count("*").alias("n"), F.sum(F.col("conf").cast("decimal(10,6)")).alias("conf"))
    weeks = (detections.select("model", "image_path").distinct().join(uploads, "image_path")
             .join(found, ["model", "image_path"], "left")
             .groupBy("model", "week_start")
             .agg(F.count("*").alias("n_images"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_heads"),
                  F.sum("conf").cast("decimal(20,6)").alias("conf")))

    before = Window.partitionBy("model").orderBy("week_start")

    def moved(total: str, count: str) -> Column:
        now, n = F.col(total).cast("decimal(20,6)"), F.col(count).cast("decimal(12,0)")
        then, m = F.lag(now).over(before), F.lag(n).over(before)
        limit = (F.lit(tolerance_pct).cast("decimal(3,0)") * (then * n).cast("decimal(33,6)"))
        return F.lit(100).cast("decimal(3,0)") * F.abs(now * m - then * n).cast("decimal(33,6)") > limit

    return weeks.select(
        "model", "week_start", "n_images", (F.col("n_heads") / F.col("n_images")).alias("mean_count"),
        F.try_divide(F.col("conf").cast("double"), F.col("n_heads").cast("double")).alias("mean_conf"),
        (F.coalesce(moved("n_heads", "n_images"), F.lit(False))
         | F.coalesce(moved("conf", "n_heads"), F.lit(False))).alias("flagged"))


def thin_spots(counts: DataFrame) -> DataFrame:
    """Images of highly uneven flights with over 30 % fewer heads than their flight's mean, fewest first.

    ``counts`` has one row per image with its flight and head count ``n``.
    """
    flight = ["field_id", "flight_id"]
    uneven = field_uniformity(counts, flight).where(health_status(F.col("cv")) == "Red")
    order = Window.partitionBy(*flight).orderBy("n", "image_path")
    return (counts.join(uneven, flight).where(10 * F.col("n") * F.col("n_images") < 7 * F.col("total_count"))
            .select("image_path", *flight, "captured_at", "n", "mean_count",
                    ((F.col("mean_count") - F.col("n")) / F.col("mean_count") * 100).alias("deficit_pct"),
                    F.row_number().over(order).cast("int").alias("rank")))
