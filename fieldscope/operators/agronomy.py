"""Field analytics: head counts per image, stand uniformity, yield and revenue.

All aggregates are keyed by field (and flight or day), so they run as hash
aggregates with a map-side phase: a field that holds a large share of the
uploads is combined inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscope.functions.numeric import round_half_up
from fieldscope.operators.ingest import distinct_flight_images
from fieldscope.operators.suppression import nms
from fieldscope.sources.presets import DEFAULT_REGION, DEFAULT_TILE_AREA_M2, REGION_PRESETS, region_presets

PRODUCTION_MODEL = "tuned_s1024_e35"
SHADOW_MODEL = "tuned_s1024_r2"

# Stand uniformity bands on the coefficient of variation (%).
GREEN_BELOW = 15.0
YELLOW_UP_TO = 30.0

HEALTH_ADVICE = {
    "Green": "Uniform stand: no action needed.",
    "Yellow": "Moderate variation: scout the weaker zones.",
    "Red": "High variation: inspect the field for gaps, lodging or disease.",
}


# ------------------------------------------------------------------ formulas

def coefficient_of_variation(std_pop: Column, mean: Column) -> Column:
    """Population standard deviation over mean, in percent; 0 when the mean is 0."""
    return F.when(mean == 0, F.lit(0.0)).otherwise(std_pop / mean * 100)


def health_status(cv: Column) -> Column:
    """'Green' below 15 %, 'Yellow' from 15 to 30 % inclusive, else 'Red'."""
    return (F.when(cv < GREEN_BELOW, F.lit("Green"))
            .when(cv <= YELLOW_UP_TO, F.lit("Yellow"))
            .otherwise(F.lit("Red")))


def health_advice(status: Column) -> Column:
    """The advisory message of a health status."""
    expr = F.lit(None).cast("string")
    for k, v in HEALTH_ADVICE.items():
        expr = F.when(status == k, F.lit(v)).otherwise(expr)
    return expr


def estimate_yield(mean_count: Column, tile_area_m2: Column, grains_per_head: Column,
                   tgw_grams: Column) -> Column:
    """Tonnes per hectare, rounded half up to 4 decimals.

    heads per m² × grains per head × grams per grain × m² per ha / g per t.
    """
    t_ha = mean_count / tile_area_m2 * grains_per_head * (tgw_grams / 1000) * 10000 / 1e6
    return round_half_up(t_ha, 4)


def project_revenue(yield_t_ha: Column, price_per_tonne: Column) -> Column:
    """Revenue per hectare: rounded yield times the price per tonne."""
    return yield_t_ha * price_per_tonne


# ----------------------------------------------------------------- operators

def field_constants(spark: SparkSession, fields: DataFrame, flight_images: DataFrame | None = None) -> DataFrame:
    """Effective constants per field: the region preset with registry overrides.

    The registry region is trimmed and matched to a preset name ignoring
    case; a null, unknown or unregistered region gives the default preset.
    Fields that appear only in uploads are included with the default.
    """
    ids = fields.select("field_id")
    if flight_images is not None:
        ids = ids.unionByName(flight_images.select("field_id"))
    ids = ids.where(F.col("field_id").isNotNull()).distinct()
    reg = fields.select("field_id", F.lower(F.trim("region")).alias("region_key"),
                        F.col("tgw_grams").alias("o_tgw"), F.col("grains_per_head").alias("o_grains"),
                        F.col("price_per_tonne").alias("o_price"), F.col("currency").alias("o_currency"),
                        F.col("tile_area_m2").alias("o_tile"))
    presets = F.broadcast(region_presets(spark))
    d_region, d_tgw, d_grains, d_price, d_currency = next(r for r in REGION_PRESETS if r[0] == DEFAULT_REGION)
    joined = ids.join(reg, "field_id", "left").join(presets, "region_key", "left")
    return joined.select(
        "field_id",
        F.coalesce("region", F.lit(d_region)).alias("region"),
        F.coalesce("o_tgw", "tgw_grams", F.lit(d_tgw)).cast("double").alias("tgw_grams"),
        F.coalesce("o_grains", "grains_per_head", F.lit(d_grains)).cast("int").alias("grains_per_head"),
        F.coalesce("o_price", "price_per_tonne", F.lit(d_price)).cast("double").alias("price_per_tonne"),
        F.coalesce("o_currency", "currency", F.lit(d_currency)).alias("currency"),
        F.coalesce("o_tile", F.lit(DEFAULT_TILE_AREA_M2)).cast("double").alias("tile_area_m2"),
    )


def heads_per_image(detections: DataFrame, model: str = PRODUCTION_MODEL, conf_min: float = 0.45, iou_threshold: float = 0.5) -> DataFrame:
    """Suppressed detections of ``model`` per image that has any; ``detections`` are ingested rows."""
    # Only numbers are carried, so that repeated rows are dropped by hash, without sorting them.
    kept = nms(detections.where(F.col("model") == model), iou_threshold=iou_threshold, conf_min=conf_min, carry=())
    return kept.groupBy("image_path").agg(F.count("*").alias("n"))


def with_heads(flight_images: DataFrame, heads: DataFrame) -> DataFrame:
    """One row per distinct uploaded image with its heads, 0 when ``heads`` has none."""
    images = distinct_flight_images(flight_images).select("image_path", "field_id", "flight_id", "captured_at")
    return (images.join(heads, "image_path", "left")
            .select("image_path", "field_id", "flight_id", "captured_at",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def detection_counts(flight_images: DataFrame, detections: DataFrame, model: str = PRODUCTION_MODEL,
                     conf_min: float = 0.45, iou_threshold: float = 0.5) -> DataFrame:
    """Heads per uploaded image: suppressed detections of ``model``, 0 when none.

    ``detections`` are ingested rows. One row per distinct uploaded image.
    """
    return with_heads(flight_images, heads_per_image(detections, model, conf_min, iou_threshold))


def field_uniformity(counts: DataFrame, by: Sequence[str] = ("field_id",), count_col: str = "n") -> DataFrame:
    """Images, total, mean and coefficient of variation of per-image counts per group."""
    n = F.col(count_col)
    stats = counts.groupBy(*by).agg(
        F.count("*").alias("n_images"),
        F.sum(n).cast("bigint").alias("total_count"),
        F.avg(n.cast("double")).alias("mean_count"),
        F.count(n).cast("decimal(18,0)").alias("_n"), F.sum(n).cast("decimal(18,0)").alias("_s"),
        F.sum(n.cast("bigint") * n).cast("decimal(18,0)").alias("_ss"),
    )
    # From whole sums, so the row order cannot move a field over a health limit.
    sd = F.sqrt((F.col("_n") * F.col("_ss") - F.col("_s") * F.col("_s")).cast("double")) / F.col("_n").cast("double")
    return (stats.withColumn("cv", coefficient_of_variation(sd, F.col("mean_count")))
            .drop("_n", "_s", "_ss"))


REPORT_COLUMNS = ["region", "n_images", "total_count", "mean_count", "cv", "health",
                  "yield_t_ha", "revenue_per_ha", "currency"]


def field_report(counts: DataFrame, constants: DataFrame, by: Sequence[str] = ("field_id",)) -> DataFrame:
    """Per group: images, head counts, uniformity, health, yield and revenue per hectare.

    ``counts`` has one row per image with ``field_id`` and ``n``; ``constants``
    is :func:`field_constants`. A group with no images gives no row.
    """
    stats = field_uniformity(counts, by)
    consts = constants.select("field_id", "region", "tgw_grams", "grains_per_head",
                              "price_per_tonne", "currency", "tile_area_m2")
    joined = stats.join(consts, "field_id", "left")
    y = estimate_yield(F.col("mean_count"), F.col("tile_area_m2"), F.col("grains_per_head"), F.col("tgw_grams"))
    return (joined
            .withColumn("health", health_status(F.col("cv")))
            .withColumn("yield_t_ha", y)
            .withColumn("revenue_per_ha", project_revenue(F.col("yield_t_ha"), F.col("price_per_tonne")))
            .select(*by, *REPORT_COLUMNS))


def display_report(report: DataFrame) -> DataFrame:
    """Display forms of a field report: mean and CV at 1 decimal, yield and
    revenue at 2 decimals with thousands separators, and the advice text."""
    return report.select(
        "*",
        F.format_number("mean_count", 1).alias("mean_count_display"),
        F.format_number("cv", 1).alias("cv_display"),
        F.format_number("yield_t_ha", 2).alias("yield_display"),
        F.format_number("revenue_per_ha", 2).alias("revenue_display"),
        health_advice(F.col("health")).alias("advice"),
    )


def daily_counts(counts: DataFrame) -> DataFrame:
    """Per field and UTC capture date: images, total, mean and CV of counts."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("captured_at") / F.lit(86_400_000_000)).cast("int"))
    return (field_uniformity(counts.withColumn("capture_date", day), by=("field_id", "capture_date"))
            .select("field_id", "capture_date", "n_images", "total_count", "mean_count", "cv"))


def shadow_gap(flight_images: DataFrame, raw_detections: DataFrame, detections: DataFrame,
               production: str = PRODUCTION_MODEL, shadow: str = SHADOW_MODEL) -> DataFrame:
    """Per field, shadow against production head counts on the images the shadow ran on."""
    ran = raw_detections.where(F.col("model") == shadow).select("image_path").distinct()
    prod = detection_counts(flight_images, detections, production).select("image_path", "field_id",
                                                                            F.col("n").alias("n_prod"))
    shad = detection_counts(flight_images, detections, shadow).select("image_path", F.col("n").alias("n_shadow"))
    per_image = prod.join(ran, "image_path", "left_semi").join(shad, "image_path")
    return (per_image.groupBy("field_id").agg(
        F.count("*").alias("n_images"),
        F.avg("n_prod").alias("mean_prod"),
        F.avg("n_shadow").alias("mean_shadow"),
        F.max(F.abs(F.col("n_shadow") - F.col("n_prod"))).cast("bigint").alias("max_abs_diff"))
        .select("field_id", "n_images", "mean_prod", "mean_shadow",
                (F.col("mean_shadow") - F.col("mean_prod")).alias("mean_diff"), "max_abs_diff"))
