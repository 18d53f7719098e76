"""Training logs: clean resumed runs and pick each run's best epoch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Gap between mAP50 and mAP50-95 above which boxes are judged loosely placed.
LOOSE_BOX_GAP = 0.30


def clean_training_log(epochs: DataFrame) -> DataFrame:
    """One row per run and epoch: the row logged last (a resumed run logs epochs again)."""
    cols = [c for c in epochs.columns if c not in ("run_id", "epoch")]
    latest = epochs.groupBy("run_id", "epoch").agg(
        F.max_by(F.struct(*cols), F.col("logged_at")).alias("_r"))
    return latest.select("run_id", "epoch", *[F.col("_r." + c).alias(c) for c in cols])


def best_epoch(clean: DataFrame) -> DataFrame:
    """Per run: the earliest epoch with the highest mAP50-95, its gap to mAP50 and a flag.

    Rows whose mAP50-95 is null or NaN (a crashed or diverged epoch) are
    not candidates; runs without candidates give no row.
    """
    cand = clean.where(F.col("map50_95").isNotNull() & ~F.isnan("map50_95"))
    best = cand.groupBy("run_id").agg(
        F.max_by(F.struct("epoch", "map50", "map50_95"),
                 F.struct(F.col("map50_95"), (-F.col("epoch")).alias("e"))).alias("_b"))
    return best.select(
        "run_id", F.col("_b.epoch").cast("int").alias("best_epoch"), F.col("_b.map50").alias("map50"),
        F.col("_b.map50_95").alias("map50_95"),
        (F.col("_b.map50") - F.col("_b.map50_95")).alias("gap"),
        ((F.col("_b.map50") - F.col("_b.map50_95")) > LOOSE_BOX_GAP).alias("flagged"))
