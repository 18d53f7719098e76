"""Dataset preparation: COCO documents → image manifest → splits → YOLO labels.

A COCO document is one row per dataset source with two arrays, ``images``
and ``annotations``. The arrays are exploded and joined on
``(source, image id)``; image ids are only unique within a source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from fieldscope.functions.boxes import coco_to_corners, coco_to_yolo, yolo_label_line
from fieldscope.functions.keys import file_name
from fieldscope.operators.ranking import dense_index, select_smallest

MANIFEST_COLUMNS = ["image_id", "coco_image_id", "source", "path", "width", "height", "bbox_count", "boxes"]


def coco_status() -> Column:
    """'no_json' with both lists null, 'not_coco' with one null, else 'ok'."""
    i, a = F.col("images").isNull(), F.col("annotations").isNull()
    return F.when(i & a, "no_json").when(i | a, "not_coco").otherwise("ok")


def usable_documents(docs: DataFrame) -> DataFrame:
    """Documents that have both an images and an annotations list."""
    return docs.where(F.col("images").isNotNull() & F.col("annotations").isNotNull())


def coco_images(docs: DataFrame) -> DataFrame:
    """Image records of usable documents, one per ``(source, id)``; repeats are copies."""
    return (usable_documents(docs).select("source", F.explode("images").alias("i"))
            .select("source", F.col("i.id").alias("coco_image_id"), F.col("i.file_name").alias("file_name"),
                    F.col("i.width").alias("width"), F.col("i.height").alias("height"))
            .dropDuplicates(["source", "coco_image_id"]))


def coco_annotations(docs: DataFrame) -> DataFrame:
    """Annotation records of usable documents with their position in the list."""
    return (usable_documents(docs).select("source", F.posexplode("annotations").alias("ann_pos", "a"))
            .select("source", "ann_pos", F.col("a.id").alias("annotation_id"),
                    F.col("a.image_id").alias("coco_image_id"), F.col("a.bbox").alias("bbox")))


def coco_source_audit(docs: DataFrame) -> DataFrame:
    """Per document: status and counts of images, distinct ids, annotations,
    orphan annotations and malformed boxes (null or not 4 values).

    Orphans are found with an anti-join of the exploded annotations against
    the document's image ids, so a large document is spread over tasks.
    """
    img = docs.select("source", F.explode("images").alias("i")).select("source", F.col("i.id").alias("id"))
    ids = img.where(F.col("id").isNotNull()).distinct()
    ann = docs.select("source", F.explode("annotations").alias("a")).select(
        "source", F.col("a.image_id").alias("id"), F.col("a.bbox").alias("bbox"))
    orphans = ann.join(ids, ["source", "id"], "left_anti").groupBy("source").agg(F.count("*").alias("n_orphans"))
    bad = F.col("bbox").isNull() | (F.size("bbox") != 4)
    ann_stats = ann.groupBy("source").agg(F.count("*").alias("n_annotations"), F.count_if(bad).alias("n_bad_boxes"))
    img_stats = img.groupBy("source").agg(F.count("*").alias("n_images"),
                                          F.countDistinct("id").alias("n_distinct_images"))
    z = F.lit(0)
    return (docs.select("source", coco_status().alias("status"))
            .join(img_stats, "source", "left").join(ann_stats, "source", "left").join(orphans, "source", "left")
            .select("source", "status",
                    *[F.coalesce(c, z).cast("bigint").alias(c) for c in
                      ("n_images", "n_distinct_images", "n_annotations", "n_orphans", "n_bad_boxes")]))


def build_manifest(docs: DataFrame) -> DataFrame:
    """One row per image with its boxes as JSON text in annotation order.

    Repeated annotation records and malformed boxes are kept as they are, so
    ``bbox_count`` counts every record; images without annotations get
    ``'[]'``; annotations of no image are dropped.
    """
    images = coco_images(docs)
    ann = coco_annotations(docs)
    boxes = (ann.groupBy("source", "coco_image_id")
             .agg(F.sort_array(F.collect_list(F.struct("ann_pos", "bbox"))).alias("_l"))
             .select("source", "coco_image_id", F.transform("_l", lambda e: e["bbox"]).alias("_b")))
    stem = F.regexp_replace(F.col("file_name"), r"\.[^.]*$", "")
    return (images.join(boxes, ["source", "coco_image_id"], "left")
            .select(stem.alias("image_id"), "coco_image_id", "source",
                    F.concat(F.col("source"), F.lit("/"), F.col("file_name")).alias("path"),
                    "width", "height",
                    F.when(F.col("_b").isNotNull(), F.size("_b")).otherwise(0).cast("int").alias("bbox_count"),
                    F.coalesce(F.to_json("_b"), F.lit("[]")).alias("boxes")))


def parse_boxes(manifest: DataFrame, col: str = "boxes") -> DataFrame:
    """One row per well-formed COCO box of the manifest's boxes text.

    The text holds a list of boxes or one flat box of four numbers. Entries
    are kept when they are lists of exactly four numbers; ``box_idx`` is the
    position among the kept entries. Unparseable text gives no rows.
    """
    nested = F.from_json(F.col(col), ArrayType(ArrayType(DoubleType())))
    flat = F.from_json(F.col(col), ArrayType(DoubleType()))
    is_flat = F.regexp_like(F.col(col), F.lit(r"^\s*\[\s*(-|\+|\.|[0-9])"))
    entries = F.when(is_flat, F.when(F.size(flat) == 4, F.array(flat))).otherwise(nested)
    kept = F.filter(entries, lambda e: e.isNotNull() & (F.size(e) == 4) & F.forall(e, lambda v: v.isNotNull()))
    keep_cols = [c for c in ("source", "coco_image_id", "image_id", "width", "height") if c in manifest.columns]
    out = manifest.select(*keep_cols, F.posexplode(kept).alias("box_idx", "b"))
    return out.select(*keep_cols, F.col("box_idx").cast("int"),
                      F.col("b")[0].alias("x"), F.col("b")[1].alias("y"),
                      F.col("b")[2].alias("w"), F.col("b")[3].alias("h"))


def annotation_geometry(docs: DataFrame, default_size: float = 1024.0) -> DataFrame:
    """Each well-formed annotation of a known image in corners and normalised YOLO values."""
    ann = (coco_annotations(docs).dropDuplicates(["source", "annotation_id"])
           .where(F.col("bbox").isNotNull() & (F.size("bbox") == 4)))
    img = coco_images(docs).select("source", "coco_image_id", "width", "height")
    j = ann.join(img, ["source", "coco_image_id"])
    x, y, w, h = (F.col("bbox")[i] for i in range(4))
    W = F.coalesce(F.col("width").cast("double"), F.lit(default_size))
    H = F.coalesce(F.col("height").cast("double"), F.lit(default_size))
    x1, y1, x2, y2 = coco_to_corners(x, y, w, h)
    xc, yc, wn, hn = coco_to_yolo(x, y, w, h, W, H)
    return j.select("source", "annotation_id", "coco_image_id",
                    x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"),
                    xc.alias("xc"), yc.alias("yc"), wn.alias("wn"), hn.alias("hn"),
                    yolo_label_line(xc, yc, wn, hn).alias("label_line"))


def _seeded_hash(seed: int, *cols: str) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def stratified_split(manifest: DataFrame, by: str = "source", test_share: float = 0.2, seed: int = 42,
                     key: Sequence[str] = ("source", "coco_image_id")) -> DataFrame:
    """Train/test split keeping each group's share.

    The test size is ``T = ceil(test_share * n)``; each group gets the floor
    of its proportional share, and the remaining places go to the groups
    with the largest remainders (ties by group). All sizes are computed in
    the plan over the small per-group count table, in integer arithmetic.
    Within a group the test images are those with the smallest seeded hash
    of their key, found without sorting the whole group in one task.
    """
    counts = manifest.groupBy(by).agg(F.count("*").alias("n_s"))
    scaled = int(round(test_share * 1_000_000))
    # One row per group: windows over the whole count table are small.
    everything = Window.partitionBy()
    q = (counts.withColumn("_n", F.sum("n_s").over(everything))
         .withColumn("_t", F.expr(f"(_n * {scaled} + 999999) div 1000000"))
         .withColumn("_base", F.expr("(n_s * _t) div _n"))
         .withColumn("_rem", F.expr("n_s * _t - _base * _n"))
         .withColumn("_left", F.col("_t") - F.sum("_base").over(everything)))
    w = Window.orderBy(F.col("_rem").desc(), F.col(by))
    quota = q.select(by, (F.col("_base") + (F.row_number().over(w) <= F.col("_left")).cast("bigint")).alias("_quota"))
    hashed = manifest.withColumn("_h", _seeded_hash(seed, *key))
    chosen = select_smallest(hashed, [by], "_h", list(key), quota, "_quota")
    return (hashed.join(chosen.withColumn("_test", F.lit(True)), list(key), "left")
            .withColumn("split", F.when(F.col("_test"), "test").otherwise("train"))
            .drop("_h", "_test"))


def group_split(rows: DataFrame, key: str = "image_id", val_share: float = 0.2, seed: int = 42,
                source_split: str = "train", new_split: str = "val") -> DataFrame:
    """Move ``ceil(val_share * m)`` of the distinct keys of ``source_split`` rows to ``new_split``.

    Every row sharing a key gets the same split; rows of other splits are
    unchanged. Keys are chosen by a seeded hash of the key alone.
    """
    train = rows.where(F.col("split") == source_split).select(key).distinct()
    scaled = int(round(val_share * 1_000_000))
    hashed = train.withColumn("_h", _seeded_hash(seed, key))

    def quota(m):
        return ((m * F.lit(scaled) + F.lit(999_999)) / F.lit(1_000_000)).cast("bigint")

    chosen = select_smallest(hashed, [], "_h", [key], quota).select(key)
    return (rows.join(chosen.withColumn("_val", F.lit(True)), key, "left")
            .withColumn("split", F.when((F.col("split") == source_split) & F.col("_val"), F.lit(new_split))
                        .otherwise(F.col("split")))
            .drop("_val"))


def dataset_profile(manifest: DataFrame, by: str = "source", total_label: str = "*") -> DataFrame:
    """Images and boxes per group plus one overall row; mean, sample deviation and max boxes per image."""
    c = F.col("bbox_count")
    g = manifest.rollup(by).agg(
        F.grouping(by).alias("_all"),
        F.count("*").alias("n_images"), F.sum(c).cast("bigint").alias("n_boxes"),
        F.avg(c.cast("double")).alias("mean_boxes"), F.stddev_samp(c.cast("double")).alias("sd_boxes"),
        F.max(c).cast("int").alias("max_boxes"))
    return g.select(F.when(F.col("_all") == 1, F.lit(total_label)).otherwise(F.col(by)).alias(by),
                    "n_images", "n_boxes", "mean_boxes", "sd_boxes", "max_boxes")


def training_targets(manifest: DataFrame, boxes: DataFrame) -> DataFrame:
    """Per image: corner boxes, labels (1), areas and crowd flags (0), plus a dense index.

    ``boxes`` is :func:`parse_boxes` output. All four arrays have one entry
    per kept box and are empty for an image without boxes.
    """
    corner = F.array(F.col("x"), F.col("y"), F.col("x") + F.col("w"), F.col("y") + F.col("h"))
    per = (boxes.groupBy("source", "coco_image_id")
           .agg(F.sort_array(F.collect_list(F.struct("box_idx", corner.alias("b")))).alias("_l"))
           .select("source", "coco_image_id", F.transform("_l", lambda e: e["b"]).alias("boxes")))
    empty_boxes = F.filter(F.array(F.array(F.lit(0.0))), lambda e: F.lit(False))
    m = (dense_index(manifest.select("source", "coco_image_id", "image_id", "path"),
                     ["source", "coco_image_id"], "idx")
         .join(per, ["source", "coco_image_id"], "left")
         .withColumn("boxes", F.coalesce("boxes", empty_boxes)))
    return m.select(
        "idx", "source", "coco_image_id", "image_id", "path", "boxes",
        F.transform("boxes", lambda b: F.lit(1).cast("bigint")).alias("labels"),
        F.transform("boxes", lambda b: (b[2] - b[0]) * (b[3] - b[1])).alias("area"),
        F.transform("boxes", lambda b: F.lit(0).cast("bigint")).alias("iscrowd"))


def yolo_labels(manifest_split: DataFrame, boxes: DataFrame, default_size: float = 1024.0) -> DataFrame:
    """Label file text per image under its split, one line per kept box.

    ``manifest_split``: manifest rows with ``split``; ``boxes``: their
    :func:`parse_boxes` rows. Values are normalised by the image's own size
    (``default_size`` when unknown). Images with no source or path are left
    out; an image without boxes gets empty text.
    """
    W = F.coalesce(F.col("width").cast("double"), F.lit(default_size))
    H = F.coalesce(F.col("height").cast("double"), F.lit(default_size))
    xc, yc, wn, hn = coco_to_yolo(F.col("x"), F.col("y"), F.col("w"), F.col("h"), W, H)
    lines = (boxes.select("source", "coco_image_id", "box_idx", yolo_label_line(xc, yc, wn, hn).alias("line"))
             .groupBy("source", "coco_image_id")
             .agg(F.sort_array(F.collect_list(F.struct("box_idx", "line"))).alias("_l"))
             .select("source", "coco_image_id", F.transform("_l", lambda e: e["line"]).alias("_lines")))
    m = manifest_split.where(F.col("source").isNotNull() & F.col("path").isNotNull())
    j = m.join(lines, ["source", "coco_image_id"], "left")
    n = F.when(F.col("_lines").isNotNull(), F.size("_lines")).otherwise(0)
    content = F.when(n > 0, F.concat(F.array_join("_lines", "\n"), F.lit("\n"))).otherwise(F.lit(""))
    return j.select("source", "coco_image_id", "split", "image_id",
                    F.format_string("labels/%s/%s.txt", F.col("split"), F.col("image_id")).alias("label_path"),
                    F.format_string("images/%s/%s", F.col("split"), file_name(F.col("path"))).alias("image_path"),
                    n.cast("int").alias("n_lines"), content.alias("content"))
