"""Detector evaluation jobs over a folder of tables.

The evaluation set is the image folder listing (``image_files``) with its
YOLO label files (``label_files``); detections with no field are the runs of
each model on that set. Flow: truth × detections → IoU pairs → best matches
→ per-image counts → summaries, comparisons and error lists.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscope.functions.keys import image_key
from fieldscope.functions.pictures import open_picture
from fieldscope.operators import ingest, scoring
from fieldscope.operators.forensics import error_box_maps, read_error_entries
from fieldscope.operators.imaging import Detector, PictureReader, detect_files
from fieldscope.operators.matching import Evaluation, average_precision as _average_precision
from fieldscope.operators.matching import iou_pairs as _iou_pairs
from fieldscope.operators.matching import models_column
from fieldscope.operators.matching import threshold_sweep as _threshold_sweep
from fieldscope.operators.stats import group_quartiles as _group_quartiles
from fieldscope.operators.suppression import nms
from fieldscope.session import new_work_dir, shared_dir, stage_table
from fieldscope.sinks.error_maps import read_error_maps, write_error_maps
from fieldscope.sinks.tables import write_table
from fieldscope.sources.files import read_results
from fieldscope.sources.folders import list_files, read_text_files
from fieldscope.sources.tables import Tables

BASELINE_MODEL = "base_s640_e50"
CANDIDATE_MODEL = "tuned_s1024_e35"


def evaluation_models(detections: DataFrame) -> list[str]:
    """Models that ran on the evaluation set (detections with no field), sorted."""
    names = detections.where(F.col("field_id").isNull() & F.col("model").isNotNull()).select("model").distinct()
    return sorted(r.model for r in names.collect())


class EvaluationSet:
    """Inputs of one evaluation run read from ``root``.

    ``images``: image files with keys; ``truth``: label boxes of images that
    have a file; ``detections``: ingested evaluation detections above the
    confidence threshold on those images. Jobs that reuse the match tables
    several times pass ``materialize=True`` to stage them once.
    """

    def __init__(self, spark: SparkSession, root: str, conf: float = 0.25, iou_threshold: float = 0.5,
                 materialize: bool = False):
        t = Tables(spark, root)
        self.tables = t
        self.conf = conf
        self.image_files = ingest.scan_images(t.image_files)
        self.keys = self.image_files.select("image_key").distinct()
        self.labels = ingest.ingest_labels(t.label_files)
        self.truth = self.labels.join(self.keys, "image_key", "left_semi")
        self.all_detections = ingest.ingest_detections(t.detections, where=F.col("field_id").isNull(), by_image=True)
        self.eval_detections = self.all_detections.join(self.keys, "image_key", "left_semi")
        # Filtered before the de-duplication, so that weak detections are never shuffled.
        self.detections = ingest.ingest_detections(t.detections, where=F.col("field_id").isNull() & (F.col("conf") > F.lit(conf)),
                                                   by_image=True).join(self.keys, "image_key", "left_semi")
        self.models = evaluation_models(t.detections)
        shared_dir(spark)
        self.eval = Evaluation(self.truth, self.detections, self.keys, self.models, iou_threshold,
                               materialize=materialize)

    def misses(self, threshold: float = 0.5) -> DataFrame:
        return self.eval.false_negatives(threshold)

    def false_positives(self) -> DataFrame:
        return self.eval.false_positives()

    def image_eval(self) -> DataFrame:
        return self.eval.evaluate_images()


def iou_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every overlapping truth box and evaluation detection (conf > 0.25) of an image, with IoU."""
    t = Tables(spark, root)
    truth = ingest.ingest_labels(t.label_files)
    det = ingest.ingest_detections(t.detections, where=F.col("field_id").isNull() & (F.col("conf") > 0.25))
    return _iou_pairs(truth, det)


def evaluate_images(spark: SparkSession, root: str) -> DataFrame:
    """Per model and evaluation image: truth count, TP, FP, FN and mean confidence."""
    return EvaluationSet(spark, root).image_eval()


def write_error_boxes(es: EvaluationSet, path: str, miss_below: float = 0.5, kinds: tuple[str, ...] = ("FN", "FP")) -> None:
    """Store the errors of an evaluation as maps keyed by image path."""
    maps = error_box_maps(es.misses(miss_below), es.false_positives(), ingest.preferred_image_file(es.image_files))
    write_error_maps(maps.where(F.col("kind").isin(*kinds)), path)


def run_evaluate_images(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store per-image results under ``out/image_eval`` and the error maps under ``out/error_maps``.

    Without ``out``, here and in the jobs below, a new folder in the shared folder is used.
    """
    out = out or new_work_dir(spark, "evaluate-images")
    es = EvaluationSet(spark, root, materialize=True)
    results = es.image_eval()
    write_table(results, f"{out}/image_eval", partition_by=("model",))
    write_error_boxes(es, f"{out}/error_maps")
    return spark.read.parquet(f"{out}/image_eval").select(results.columns)


def false_negatives(spark: SparkSession, root: str, t: float = 0.5) -> DataFrame:
    """Truth boxes each model missed (best IoU below ``t``), with the best IoU."""
    return EvaluationSet(spark, root).misses(t)


def classify_false_positives(spark: SparkSession, root: str) -> DataFrame:
    """False detections with best IoU and type (hallucination or localization)."""
    return EvaluationSet(spark, root).false_positives()


def run_classify_false_positives(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the false detections as maps keyed by image path under ``out/error_maps``, and return them."""
    es = EvaluationSet(spark, root, materialize=True)
    write_error_boxes(es, f"{out or new_work_dir(spark, 'false-positives')}/error_maps", kinds=("FP",))
    return es.false_positives()


def evaluation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Micro precision, recall and F1 per model."""
    return scoring.evaluation_summary(EvaluationSet(spark, root).image_eval())


def image_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-image precision, recall and F1, images with truth only."""
    return scoring.image_metrics(EvaluationSet(spark, root).image_eval())


def compare_models(spark: SparkSession, root: str, baseline: str = BASELINE_MODEL,
                   candidate: str = CANDIDATE_MODEL) -> DataFrame:
    """Baseline against candidate: error totals, macro image metrics and change in percent."""
    return scoring.compare_models(EvaluationSet(spark, root).image_eval(), baseline, candidate)


def hardest_images(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """The ``k`` images with most false positives plus misses, per model."""
    return scoring.hardest_images(EvaluationSet(spark, root).image_eval(), k)


def crowding_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares slope and intercept of misses on truth count per model."""
    return scoring.crowding_trend(EvaluationSet(spark, root).image_eval())


def severity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Image Jaccard distribution within false-positive severity buckets per model."""
    return scoring.severity_profile(stage_table(EvaluationSet(spark, root).image_eval(), "image-results"))


def recall_by_box_size(spark: SparkSession, root: str) -> DataFrame:
    """Recall per model on small truth boxes (area under 1024 px²) and on the others."""
    return EvaluationSet(spark, root).eval.recall_by_box_size()


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Summed counts and scores per model at confidence thresholds 0.05 to 0.95."""
    es = EvaluationSet(spark, root)
    thresholds = [k / 20 for k in range(1, 20)]
    return _threshold_sweep(es.truth, es.eval_detections, es.models, thresholds)


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    """COCO-style mAP@50 and mAP@50-95 per model on the evaluation set."""
    es = EvaluationSet(spark, root)
    return _average_precision(es.truth, es.eval_detections, es.models)


def miss_summary(spark: SparkSession, root: str, t: float = 0.1) -> DataFrame:
    """Total misses (best IoU below 0.1) per model, with rates, affected and skipped images."""
    return _miss_summary(EvaluationSet(spark, root), t)


def run_miss_summary(spark: SparkSession, root: str, out: str | None = None, t: float = 0.1) -> DataFrame:
    """Store the total misses as maps keyed by image path under ``out/error_maps``, and return their summary."""
    es = EvaluationSet(spark, root, materialize=True)
    write_error_boxes(es, f"{out or new_work_dir(spark, 'misses')}/error_maps", miss_below=t, kinds=("FN",))
    return _miss_summary(es, t)


def _miss_summary(es: EvaluationSet, t: float) -> DataFrame:
    spark = es.labels.sparkSession
    misses = es.misses(t)
    n_truth = es.labels.count()
    label_keys = es.tables.label_files.select(ingest.strip_suffix("path", ".txt").alias("image_key"))
    skipped = label_keys.join(es.keys, "image_key", "left_anti").count()
    spine = spark.createDataFrame([(m,) for m in es.models], "model string")
    agg = misses.groupBy("model").agg(F.count("*").alias("n_missed"),
                                      F.countDistinct("image_key").alias("images_with_miss"))
    z = F.lit(0)
    return (spine.join(agg, "model", "left")
            .select("model", F.lit(n_truth).cast("bigint").alias("n_truth"),
                    F.coalesce("n_missed", z).cast("bigint").alias("n_missed"),
                    F.coalesce(F.try_divide(F.coalesce("n_missed", z) * 100.0, F.lit(n_truth).cast("double")),
                               F.lit(0.0)).alias("miss_rate_pct"),
                    F.coalesce("images_with_miss", z).cast("bigint").alias("images_with_miss"),
                    F.lit(skipped).cast("bigint").alias("images_skipped")))


def fp_summary(spark: SparkSession, root: str) -> DataFrame:
    """False positives per model: total, by type, and the share of evaluation images affected."""
    es = EvaluationSet(spark, root)
    fp = es.false_positives()
    n_images = es.keys.count()
    spine = spark.createDataFrame([(m,) for m in es.models], "model string")
    agg = fp.groupBy("model").agg(
        F.count("*").alias("n_fp"),
        F.count_if(F.col("error_type") == "hallucination").alias("n_hallucination"),
        F.count_if(F.col("error_type") == "localization").alias("n_localization"),
        F.countDistinct("image_key").alias("images_with_fp"))
    z = F.lit(0)
    return (spine.join(agg, "model", "left")
            .select("model", *[F.coalesce(c, z).cast("bigint").alias(c) for c in
                               ("n_fp", "n_hallucination", "n_localization", "images_with_fp")],
                    F.lit(n_images).cast("bigint").alias("n_images"))
            .withColumn("share_images_pct", F.coalesce(
                F.try_divide(F.col("images_with_fp") * 100.0, F.col("n_images").cast("double")), F.lit(0.0))))


def image_universe(spark: SparkSession, root: str) -> DataFrame:
    """Every image key known to label files, misses (IoU 0.1) or false positives, per model."""
    es = EvaluationSet(spark, root)
    label_keys = es.tables.label_files.select(ingest.strip_suffix("path", ".txt").alias("image_key")).distinct()
    labels = label_keys.withColumn("model", F.explode(models_column(es.models))).withColumn("src", F.lit("l"))
    fn = es.misses(0.1).select("model", "image_key").withColumn("src", F.lit("n"))
    fp = es.false_positives().select("model", "image_key").withColumn("src", F.lit("p"))
    u = labels.unionByName(fn).unionByName(fp)
    return u.groupBy("model", "image_key").agg(
        F.max(F.col("src") == "l").alias("in_labels"),
        F.max(F.col("src") == "n").alias("has_fn"),
        F.max(F.col("src") == "p").alias("has_fp"))


def reconstruct_eval(spark: SparkSession, root: str) -> DataFrame:
    """Per-image results rebuilt from misses at IoU 0.1, false positives and label line counts."""
    es = EvaluationSet(spark, root)
    audit = ingest.label_line_audit(es.tables.label_files).select(
        ingest.strip_suffix("path", ".txt").alias("image_key"), "n_lines", "n_blank")
    return scoring.reconstruct_eval(es.models, audit, audit.select("image_key"),
                                    es.misses(0.1), es.false_positives())


def group_quartiles_conf_fp(es: EvaluationSet) -> DataFrame:
    """Quartile rows of image confidence (zeros excluded) and FP counts per model."""
    ev = es.image_eval()
    conf = _group_quartiles(ev.where(F.col("avg_conf") > 0), ["model"], "avg_conf")
    fp = _group_quartiles(ev, ["model"], "fp")
    return (conf.withColumn("variable", F.lit("avg_conf"))
            .unionByName(fp.withColumn("variable", F.lit("fp"))))


def annotation_review(spark: SparkSession, root: str, model: str = CANDIDATE_MODEL) -> DataFrame:
    """Likely annotation errors: heads that all models find but nobody labelled, and labels that all miss.

    A ``missing_label`` is a false positive of ``model`` that a detection of
    every other model covers with an IoU of at least 0.5; a ``doubtful_label``
    is a truth box that no model overlaps by 0.1.
    """
    es = EvaluationSet(spark, root, materialize=True)
    corners = ["x1", "y1", "x2", "y2"]
    false = (es.eval.detection_matches().where((F.col("model") == model) & (F.col("best_iou") < es.eval.iou_threshold))
             .select("image_key", F.col("det_idx").alias("box_idx"), *corners, "conf"))
    others = [m for m in es.models if m != model]
    seen = (_iou_pairs(false, es.eval.detection_matches().where(F.col("model") != model)).where("iou >= 0.5")
            .groupBy("image_key", "box_idx").agg(F.countDistinct("model").alias("n")))
    missing = (false.join(seen, ["image_key", "box_idx"], "left").where(F.coalesce("n", F.lit(0)) == len(others))
               .select(F.lit("missing_label").alias("kind"), "image_key", F.col("box_idx").alias("idx"), *corners, "conf"))
    doubtful = (es.misses(0.1).groupBy("image_key", F.col("box_idx").alias("idx"))
                .agg(F.count("*").alias("n"), *[F.first(c).alias(c) for c in corners]).where(F.col("n") == len(es.models))
                .select(F.lit("doubtful_label").alias("kind"), "image_key", "idx", *corners,
                        F.lit(None).cast("double").alias("conf")))
    return missing.union(doubtful)


def compare_stored_results(spark: SparkSession, error_maps: str, results: str, label_files: DataFrame) -> DataFrame:
    """Compare a baseline known by its error maps with a candidate known by its results per image.

    ``error_maps`` holds the misses and false positives of one model; its images are
    rebuilt from them and the label files (see :func:`fieldscope.operators.scoring.reconstruct_eval`).
    ``results`` are CSV files as :func:`fieldscope.sources.files.read_results` reads them.
    """
    errors = read_error_entries(read_error_maps(spark, error_maps)).withColumn("model", F.lit("baseline"))
    audit = ingest.label_line_audit(label_files).select(ingest.strip_suffix("path", ".txt").alias("image_key"), "n_lines", "n_blank")
    baseline = scoring.reconstruct_eval(["baseline"], audit, audit.select("image_key"), errors.where("kind = 'FN'"), errors.where("kind = 'FP'"))
    candidate = read_results(spark, results, "images").toDF("image_key", "n_truth", "tp", "fp", "fn", "avg_conf")
    return scoring.compare_results(baseline, candidate)


def confidence_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Per model and confidence band of a tenth, the share of detections that are real heads, and how far confidence is from it.

    Images without a label file cannot be judged and are left out.
    """
    es = EvaluationSet(spark, root)
    judged = es.tables.label_files.select(ingest.strip_suffix("path", ".txt").alias("image_key"))
    found = es.eval_detections.join(judged, "image_key", "left_semi")
    best = Evaluation(es.truth, found, es.keys, es.models).detection_matches()
    # Confidence carries four decimals; as such, band limits fall on exact values.
    band = F.least(F.floor(F.col("conf").cast("decimal(18,4)") * 10), F.lit(9)).cast("int")
    bands = best.groupBy("model", band.alias("band")).agg(F.count("*").alias("n"), F.count_if(F.col("best_iou") >= 0.5).alias("n_real"),
                                                          F.avg("conf").alias("mean_conf"))
    return bands.withColumn("share_real", F.col("n_real") / F.col("n")).withColumn("gap", F.col("mean_conf") - F.col("share_real"))


def count_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per model, how far the heads counted as on field uploads lie from the labelled ones.

    ``bias_pct`` is also the relative error that reaches the yield; ``n_ghosts`` are
    counted heads that touch no labelled one.
    """
    es = EvaluationSet(spark, root)
    judged = es.keys.join(es.tables.label_files.select(ingest.strip_suffix("path", ".txt").alias("image_key")), "image_key", "left_semi").distinct()
    kept = nms(es.all_detections, iou_threshold=0.5, conf_min=0.45).withColumn("image_key", image_key("image_path")).join(judged, "image_key", "left_semi")
    # Several files of one key each have heads, numbered from 0 again.
    heads = stage_table(kept.withColumn("det_idx", F.monotonically_increasing_id()), "heads")
    truth = es.truth.groupBy("image_key").agg(F.count("*").alias("truth"))
    touched = _iou_pairs(es.truth, heads).where("iou > 0").select("det_idx").distinct().withColumn("touched", F.lit(True))
    counted = heads.join(touched, "det_idx", "left").groupBy("model", "image_key").agg(F.count("*").alias("heads"), F.count_if(F.col("touched").isNull()).alias("ghosts"))
    each = (judged.withColumn("model", F.explode(models_column(es.models))).join(truth, "image_key", "left").join(counted, ["model", "image_key"], "left")
            .na.fill(0, ["truth", "heads", "ghosts"]))
    off = F.col("heads") - F.col("truth")
    sums = each.groupBy("model").agg(F.count("*").alias("n_images"), F.sum("truth").alias("total_truth"), F.sum("heads").alias("total_heads"),
                                     F.avg(F.abs(off)).alias("mae"), F.sqrt(F.avg(off * off)).alias("rmse"), F.sum("ghosts").alias("n_ghosts"))
    share = 100 / F.when(F.col("total_truth") > 0, F.col("total_truth"))
    return sums.select("model", "n_images", "total_truth", "total_heads", ((F.col("total_heads") - F.col("total_truth")) * share).alias("bias_pct"),
                       "mae", "rmse", "n_ghosts", (F.col("n_ghosts") * share).alias("ghost_pct"))


def evaluate_picture_folder(spark: SparkSession, pictures: str, labels: str, out: str, model_factory: Callable[[], Detector],
                            open_picture: PictureReader = open_picture) -> DataFrame:
    """Score a detector on every picture below the folder ``pictures`` against the label files below ``labels``.

    ``out`` gets the scores per picture (``results``), misses and false positives as error maps
    (``error_maps``) and the pictures that gave no result, with the reason (``failures``). Pictures of one key,
    such as ``a.png`` and ``a.jpg``, share a label file and each have a row; without a label file a picture has no heads.
    """
    listed = stage_table(list_files(spark, pictures), "pictures")
    files = ingest.scan_images(listed).select("path").join(listed.select("path", "location"), "path")
    # Each picture is an image of its own here, named by its path.
    found = stage_table(detect_files(files, model_factory, open_picture, conf=0.25, iou=None), "detections").withColumnRenamed("path", "image_path")
    failures = found.where(F.col("status").startswith("failed")).select("image_path", F.col("status").alias("reason"))
    write_table(failures, f"{out}/failures")
    images = found.where(~F.col("status").startswith("failed")).select("image_path").distinct().withColumn("key", image_key("image_path"))
    truth = ingest.ingest_labels(read_text_files(spark, labels)).withColumnRenamed("image_key", "key").join(images, "key").drop("key")
    boxes = found.where("status = 'ok'").withColumn("model", F.lit("detector"))
    scored = Evaluation(truth.withColumnRenamed("image_path", "image_key"), boxes.withColumnRenamed("image_path", "image_key"),
                        images.select(F.col("image_path").alias("image_key")), ["detector"], materialize=True)
    results = scored.evaluate_images().withColumnRenamed("image_key", "image_path")
    write_table(results.select("image_path", image_key("image_path").alias("image_key"), "n_truth", "tp", "fp", "fn", "avg_conf"), f"{out}/results")
    write_error_maps(error_box_maps(scored.false_negatives(), scored.false_positives(), images.select(
        F.col("image_path").alias("image_key"), "image_path")), f"{out}/error_maps")
    return spark.read.parquet(f"{out}/results")
