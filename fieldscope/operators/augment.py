"""Box-consistent augmentation decided per image from a seed.

The flips and the brightness gain of an image follow from a seeded hash of
its key, so every box of an image gets the same transform on every run, on
any partitioning. The pixel side applies the same choice (see
:mod:`fieldscope.operators.imaging`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _unit(seed: int, key: Column, salt: str) -> Column:
    """A uniform number in [0, 1) from a seeded 64-bit hash of the key."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), key)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def augmentation_choice(images: DataFrame, key: str = "image_key", seed: int = 42,
                        flip_p: float = 0.5, gain_range: tuple[float, float] = (0.4, 1.6)) -> DataFrame:
    """Add ``hflip``, ``vflip`` (each with probability ``flip_p``) and ``gain``."""
    k = F.col(key)
    lo, hi = gain_range
    return (images.withColumn("hflip", _unit(seed, k, "h") < flip_p)
            .withColumn("vflip", _unit(seed, k, "v") < flip_p)
            .withColumn("gain", F.lit(lo) + _unit(seed, k, "g") * (hi - lo)))


def transform_boxes(boxes: DataFrame, width: float = 1024.0, height: float = 1024.0, seed: int = 42) -> DataFrame:
    """Flip each image's corner boxes by its seeded choice; sizes are kept.

    A horizontal flip maps ``x1, x2`` to ``W - x2, W - x1``; vertical flips
    do the same for ``y``. Applying the flips again restores the input.
    """
    c = augmentation_choice(boxes, seed=seed)
    W, H = F.lit(float(width)), F.lit(float(height))
    return c.select(
        "image_key", "box_idx", "hflip", "vflip", "gain",
        F.when(F.col("hflip"), W - F.col("x2")).otherwise(F.col("x1")).alias("x1"),
        F.when(F.col("vflip"), H - F.col("y2")).otherwise(F.col("y1")).alias("y1"),
        F.when(F.col("hflip"), W - F.col("x1")).otherwise(F.col("x2")).alias("x2"),
        F.when(F.col("vflip"), H - F.col("y1")).otherwise(F.col("y2")).alias("y2"))
