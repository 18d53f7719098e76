"""Matching truth boxes with detections.

The boxes of one picture are few (a label file's lines, and the detector's
output cap), so truth and detections are brought together by picture, and
every later step per box or per picture stays where they are. For pictures
with very many boxes :func:`iou_pairs` can also join on a coarse grid: each
box is replicated into the cells it touches, and a pair is kept only in the
cell holding the top-left corner of its intersection, which both boxes cover;
so every overlapping pair appears exactly once.

Matching is not one-to-one, as in the per-image evaluation: a truth box is
matched when its best IoU with any detection reaches the threshold, and a
detection is a false positive when its best IoU with every truth box stays
below it. Average precision uses one-to-one greedy matching instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldscope.functions.boxes import iou, overlaps
from fieldscope.functions.numeric import round_half_up, safe_ratio
from fieldscope.operators.ranking import running_totals
from fieldscope.session import stage_table, task_count

CORNERS = ("x1", "y1", "x2", "y2")
MAX_CELLS = 16

# What matching needs of a detection, and what error lists show of it.
DETECTION_COLUMNS = ("model", "image_key", "det_idx", *CORNERS, "conf")


def _cell(v: Column, cell: float, max_cells: int) -> Column:
    return F.least(F.greatest(F.floor(v / F.lit(cell)), F.lit(0)), F.lit(max_cells - 1)).cast("int")


def _with_cells(df: DataFrame, cell: float, max_cells: int) -> DataFrame:
    cx = F.sequence(_cell(F.col("x1"), cell, max_cells), _cell(F.col("x2"), cell, max_cells))
    cy = F.sequence(_cell(F.col("y1"), cell, max_cells), _cell(F.col("y2"), cell, max_cells))
    cells = F.flatten(F.transform(cx, lambda i: F.transform(cy, lambda j: F.struct(i.alias("cx"), j.alias("cy")))))
    return df.withColumn("_c", F.explode(cells)).withColumn("cx", F.col("_c.cx")).withColumn(
        "cy", F.col("_c.cy")).drop("_c")


def iou_pairs(truth: DataFrame, detections: DataFrame, cell: float | None = None,
              max_cells: int = MAX_CELLS, keep: Sequence[str] = ()) -> DataFrame:
    """Every overlapping (truth box, detection) pair of the same image, with IoU.

    ``truth``: ``image_key, box_idx, x1, y1, x2, y2``; ``detections``:
    ``model, image_key, det_idx, x1, y1, x2, y2`` plus ``keep`` columns.
    Pairs that only touch or lie apart are absent, meaning IoU 0. With
    ``cell``, in pixels, a picture's boxes are spread over a grid of that width.
    """
    t = truth.select("image_key", "box_idx", *[F.col(c).alias("t_" + c) for c in ("x1", "y1", "x2", "y2")])
    d = detections.select("model", "image_key", "det_idx", *keep,
                          *[F.col(c).alias("d_" + c) for c in ("x1", "y1", "x2", "y2")])
    tb = tuple(F.col("t_" + c) for c in ("x1", "y1", "x2", "y2"))
    db = tuple(F.col("d_" + c) for c in ("x1", "y1", "x2", "y2"))
    if cell is None:
        joined = t.join(d, "image_key").where(overlaps(tb, db))
    else:
        def cells(df, p):
            return _with_cells(df.withColumnsRenamed({f"{p}{c}": c for c in ("x1", "y1", "x2", "y2")}),
                               cell, max_cells).withColumnsRenamed({c: f"{p}{c}" for c in ("x1", "y1", "x2", "y2")})
        tc, dc = cells(t, "t_"), cells(d, "d_")
        owner = ((_cell(F.greatest(tb[0], db[0]), cell, max_cells) == F.col("cx"))
                 & (_cell(F.greatest(tb[1], db[1]), cell, max_cells) == F.col("cy")))
        joined = tc.join(dc, ["image_key", "cx", "cy"]).where(overlaps(tb, db) & owner)
    return joined.select("model", "image_key", "box_idx", "det_idx", *keep, iou(tb, db).alias("iou"))


def models_column(models: Sequence[str]) -> Column:
    """The model list as a literal array, for crossing a small model dimension into rows."""
    return F.array(*[F.lit(m) for m in models])


def with_best_iou(boxes: DataFrame, others: DataFrame, index: str, models: Sequence[str] | None = None) -> DataFrame:
    """``boxes`` with ``best_iou``, the best IoU with any of the ``others`` in its image (0 without overlap).

    With ``models``, each box has ``best`` instead, the ``best_iou`` of each ``model``'s ``others``; every
    pair is still looked at once. ``index`` numbers the boxes of a model and image; boxes of one
    number, from several files of an image, share the best of them.
    """
    other = others.select(*[F.col(c).alias(f"_{c}") for c in ("image_key", *CORNERS, *(["model"] if models is not None else []))])
    own, its = tuple(F.col(c) for c in CORNERS), tuple(F.col(f"_{c}") for c in CORNERS)
    rows = boxes.withColumn("_row", F.monotonically_increasing_id())
    met = rows.join(other, (F.col("image_key") == F.col("_image_key")) & overlaps(own, its), "left").groupBy(rows.columns)
    if models is None:
        best = met.agg(F.max(F.coalesce(iou(own, its), F.lit(0.0))).alias("_iou"))
        return best.select(*boxes.columns, F.max("_iou").over(Window.partitionBy("model", "image_key", index)).alias("best_iou"))
    if not models:
        return boxes.withColumn("best", F.array().cast("array<struct<model:string,best_iou:double>>"))
    wide = met.agg(*[F.max(F.when(F.col("_model") == m, iou(own, its))).alias(f"_iou{k}") for k, m in enumerate(models)])
    shared = Window.partitionBy("image_key", index)
    return wide.select(*boxes.columns, F.array(*[F.struct(F.lit(m).alias("model"), F.coalesce(F.max(f"_iou{k}").over(shared), F.lit(0.0)).alias("best_iou"))
                                                 for k, m in enumerate(models)]).alias("best"))


class Evaluation:
    """Matching of one truth set against one detection set at one threshold.

    ``truth``: evaluation truth boxes; ``detections``: evaluation detections
    already filtered by confidence; ``images``: one row per evaluated image
    key; ``models``: the models to score, each scored on every image.

    Everything derives from two per-box tables: every truth box per model
    with its best IoU, and every detection with its best IoU. With
    ``materialize`` they and the results per image are written once as tables in the session's shared
    folder, so the jobs that use several results read them instead of
    repeating the pair join, and a lost executor does not send the
    recomputation back to the scans.
    """

    def __init__(self, truth: DataFrame, detections: DataFrame, images: DataFrame,
                 models: Sequence[str], iou_threshold: float = 0.5, materialize: bool = False):
        self.truth = truth
        self.detections = detections.select([c for c in detections.columns if c in DETECTION_COLUMNS])
        self.images = images.select("image_key").distinct()
        self.models = list(models)
        self.iou_threshold = iou_threshold
        self.materialize = materialize
        self._truth_boxes = None
        self._truth_matches = None
        self._detection_matches = None
        self._results = None

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return stage_table(df, name) if self.materialize else df

    def truth_boxes(self) -> DataFrame:
        """The truth boxes; both sides of the matching read them, and label files are parsed once."""
        if self._truth_boxes is None:
            self._truth_boxes = self._keep(self.truth, "truth")
        return self._truth_boxes

    def truth_by_model(self) -> DataFrame:
        """Every truth box once per model, with its best IoU (0 without overlap)."""
        if self._truth_matches is None:
            # The stored matches hold every detection once, so the raw rows are not read again. Those that overlap nothing are nobody's best.
            found = self.detection_matches().where("best_iou > 0") if self.materialize else self.detections
            truth = self.truth_boxes()
            if self.materialize:
                # The stored boxes take little room beside their pairs, by which the tasks have to be measured.
                truth = truth.repartition(task_count(truth), "image_key")
            # Stored once per box, since the corners are the same for all models.
            matches = self._keep(with_best_iou(truth, found, "box_idx", self.models), "truth-matches")
            self._truth_matches = matches.select(*self.truth.columns, F.inline("best"))
        return self._truth_matches

    def detection_matches(self) -> DataFrame:
        """Every detection with its best IoU over the image's truth boxes (0 without overlap)."""
        if self._detection_matches is None:
            self._detection_matches = self._keep(with_best_iou(self.detections, self.truth_boxes(), "det_idx"), "detection-matches")
        return self._detection_matches

    def false_negatives(self, threshold: float | None = None) -> DataFrame:
        """Truth boxes whose best IoU is below ``threshold`` (exactly the threshold matches)."""
        thr = self.iou_threshold if threshold is None else threshold
        return (self.truth_by_model().where(F.col("best_iou") < F.lit(thr))
                .select("model", "image_key", "box_idx", "x1", "y1", "x2", "y2", "best_iou"))

    def false_positives(self) -> DataFrame:
        """Detections whose best IoU is below the threshold, typed by overlap.

        ``hallucination`` has no overlap at all; ``localization`` overlaps a
        truth box too little. ``conf`` and ``max_iou`` are rounded half up to
        4 decimals; the type uses the unrounded IoU.
        """
        best = F.col("best_iou")
        return (self.detection_matches().where(best < F.lit(self.iou_threshold))
                .select("model", "image_key", "det_idx", "x1", "y1", "x2", "y2",
                        round_half_up(F.col("conf"), 4).alias("conf"),
                        round_half_up(best, 4).alias("max_iou"),
                        F.when(best == 0, "hallucination").otherwise("localization").alias("error_type")))

    def evaluate_images(self) -> DataFrame:
        """Per model and image: truth count, TP (matched truth), FP, FN and mean confidence."""
        if self._results is None:
            self._results = self._keep(self._evaluate_images(), "image-results")
        return self._results

    def _evaluate_images(self) -> DataFrame:
        thr = F.lit(self.iou_threshold)
        spine = self.images.withColumn("model", F.explode(models_column(self.models)))
        t = self.truth_by_model().groupBy("model", "image_key").agg(
            F.count("*").alias("n_truth"), F.count_if(F.col("best_iou") >= thr).alias("tp"))
        d = self.detection_matches().groupBy("model", "image_key").agg(
            F.count_if(F.col("best_iou") < thr).alias("fp"),
            F.avg(F.col("conf").cast("decimal(18,4)")).alias("_mean"))
        z = F.lit(0)
        return (spine.join(t, ["model", "image_key"], "left")
                .join(d, ["model", "image_key"], "left")
                .select("model", "image_key",
                        F.coalesce("n_truth", z).cast("bigint").alias("n_truth"),
                        F.coalesce("tp", z).cast("bigint").alias("tp"),
                        F.coalesce("fp", z).cast("bigint").alias("fp"),
                        (F.coalesce("n_truth", z) - F.coalesce("tp", z)).cast("bigint").alias("fn"),
                        F.coalesce(round_half_up(F.col("_mean"), 4).cast("double"), F.lit(0.0)).alias("avg_conf")))

    def recall_by_box_size(self, small_area: float = 1024.0) -> DataFrame:
        """Recall per model for small truth boxes (area below ``small_area``) and the others."""
        size = F.when((F.col("x2") - F.col("x1")) * (F.col("y2") - F.col("y1")) < small_area,
                      "small").otherwise("other")
        tm = self.truth_by_model().withColumn("size", size)
        return (tm.groupBy("model", "size").agg(
            F.count("*").alias("n_truth"),
            F.count_if(F.col("best_iou") >= F.lit(self.iou_threshold)).alias("n_matched"))
            .withColumn("recall", F.col("n_matched") / F.col("n_truth")))


def score_columns(tp: Column, fp: Column, fn: Column) -> list[Column]:
    """Precision, recall and F1, each 0 on a zero denominator."""
    p = safe_ratio(tp, tp + fp)
    r = safe_ratio(tp, tp + fn)
    return [p.alias("precision"), r.alias("recall"), safe_ratio(2 * p * r, p + r).alias("f1")]


def threshold_sweep(truth: DataFrame, detections: DataFrame, models: Sequence[str],
                    thresholds: Sequence[float], iou_threshold: float = 0.5,
                    cell: float | None = None) -> DataFrame:
    """Summed TP, FP, FN and scores per model for each confidence threshold.

    One pair join at the lowest threshold serves all of them: a truth box is
    matched at ``c`` when the most confident detection reaching the IoU
    threshold has ``conf > c``, and a detection's best IoU does not depend
    on ``c``. Each threshold is one conditional count in a single aggregate.
    """
    cmin = min(thresholds)
    d = detections.where(F.col("conf") > F.lit(cmin))
    pairs = iou_pairs(truth, d, cell, keep=("conf",))
    thr = F.lit(iou_threshold)
    truth_conf = (pairs.where(F.col("iou") >= thr)
                  .groupBy("model", "image_key", "box_idx").agg(F.max("conf").alias("m")))
    det_best = pairs.groupBy("model", "image_key", "det_idx").agg(F.max("iou").alias("best_iou"))
    dets = (d.join(det_best, ["model", "image_key", "det_idx"], "left")
            .withColumn("is_fp", F.coalesce(F.col("best_iou"), F.lit(0.0)) < thr))
    n_truth = truth.count()
    ks = list(range(len(thresholds)))
    tp_agg = truth_conf.groupBy("model").agg(
        *[F.count_if(F.col("m") > F.lit(thresholds[k])).alias(f"tp_{k}") for k in ks])
    fp_agg = dets.groupBy("model").agg(
        *[F.count_if(F.col("is_fp") & (F.col("conf") > F.lit(thresholds[k]))).alias(f"fp_{k}") for k in ks])
    spine = d.sparkSession.createDataFrame([(m,) for m in models], "model string")
    wide = spine.join(tp_agg, "model", "left").join(fp_agg, "model", "left")
    stack = F.explode(F.array(*[F.struct(F.lit(float(thresholds[k])).alias("c"),
                                         F.coalesce(F.col(f"tp_{k}"), F.lit(0)).alias("tp"),
                                         F.coalesce(F.col(f"fp_{k}"), F.lit(0)).alias("fp")) for k in ks]))
    long = wide.select("model", stack.alias("s")).select(
        "model", "s.c", F.col("s.tp").cast("bigint").alias("tp"), F.col("s.fp").cast("bigint").alias("fp"))
    long = long.withColumn("fn", (F.lit(n_truth) - F.col("tp")).cast("bigint"))
    return long.select("model", "c", "tp", "fp", "fn", *score_columns(F.col("tp"), F.col("fp"), F.col("fn")))


def match_candidates(truth: DataFrame, detections: DataFrame, iou_thresholds: Sequence[float], cell: float | None = None, max_cells: int = MAX_CELLS) -> DataFrame:
    """Per model and image its detections (``dets``), most confident first, and the ``pairs`` of them with truth boxes that they may match, best first.

    Bit k of a pair's ``levels`` tells that the IoU reaches ``iou_thresholds[k]``.
    Without ``cell`` everything stays where the image's boxes are.
    """
    t, d = truth.select("image_key", "box_idx", *CORNERS), detections.withColumn("_row", F.monotonically_increasing_id())
    keys = ["image_key"]
    if cell is not None:
        t, d, keys = _with_cells(t, cell, max_cells), _with_cells(d, cell, max_cells), ["image_key", "cx", "cy"]
    t = t.select(*[F.col(c).alias(f"_{c}") for c in t.columns])
    own, its = tuple(F.col(c) for c in CORNERS), tuple(F.col(f"_{c}") for c in CORNERS)
    near = reduce(and_, [F.col(k) == F.col(f"_{k}") for k in keys]) & overlaps(own, its) & (iou(own, its) >= F.lit(float(min(iou_thresholds))))
    if cell is not None:
        near &= ((_cell(F.greatest(own[0], its[0]), cell, max_cells) == F.col("cx"))
                 & (_cell(F.greatest(own[1], its[1]), cell, max_cells) == F.col("cy")))
    levels = reduce(add, [F.when(iou(own, its) >= F.lit(float(t)), 1 << k).otherwise(0) for k, t in enumerate(iou_thresholds)])
    pair = F.struct("det_idx", (-iou(own, its)).alias("neg_iou"), F.col("_box_idx").alias("box_idx"), levels.alias("levels"))
    # A detection comes once for each of its pairs, so its own columns are gathered as a set.
    return d.join(t, near, "left").groupBy("model", "image_key").agg(
        F.sort_array(F.collect_set(F.struct((-F.col("conf")).alias("neg_conf"), "det_idx", "_row"))).alias("dets"),
        F.sort_array(F.collect_list(F.when(F.col("_box_idx").isNotNull(), pair))).alias("pairs"))


def greedy_matches() -> Column:
    """An image's detections with ``hits``: bit k is set where one finds a truth box of its own at the k-th threshold.

    Works on rows of :func:`match_candidates`. A pair is made at all levels where
    neither its truth box nor its detection is taken yet. Detections of one number, from several
    files of an image, share their candidates and count as matched together.
    """
    pairs = F.flatten(F.transform("dets", lambda d, i: F.transform(F.filter("pairs", lambda c: c["det_idx"] == d["det_idx"]), lambda c: F.struct(
        i.alias("det"), c["det_idx"].alias("det_idx"), c["box_idx"].alias("box_idx"), c["levels"].alias("levels")))))
    none = F.array().cast("array<struct<det:int,det_idx:int,box_idx:int,levels:int>>")

    def levels_of(taken: Column, which: Callable[[Column], Column]) -> Column:
        return F.aggregate(F.filter(taken, which), F.lit(0), lambda found, p: found.bitwiseOR(p["levels"]))

    def step(taken: Column, p: Column) -> Column:
        busy = levels_of(taken, lambda q: (q["det"] == p["det"]) | (q["box_idx"] == p["box_idx"]))
        return F.concat(taken, F.array(F.struct(p["det"].alias("det"), p["det_idx"].alias("det_idx"), p["box_idx"].alias("box_idx"),
                                                p["levels"].bitwiseAND(F.bitwise_not(busy)).alias("levels"))))

    return F.aggregate(pairs, none, step, lambda taken: F.transform("dets", lambda d: F.struct(
        d["neg_conf"].alias("neg_conf"), d["det_idx"].alias("det_idx"), levels_of(taken, lambda q: q["det_idx"] == d["det_idx"]).alias("hits"))))


def average_precision(truth: DataFrame, detections: DataFrame, models: Sequence[str],
                      iou_thresholds: Sequence[float] = tuple(round(0.5 + 0.05 * i, 2) for i in range(10)),
                      recall_points: int = 101, cell: float | None = None) -> DataFrame:
    """COCO-style mAP@50 and mAP@50-95 per model with one-to-one greedy matching.

    Per image and IoU threshold, detections in confidence order (then
    ``det_idx``) each take the unmatched truth box of highest IoU at or above
    the threshold (ties by ``box_idx``). One walk over the image's sorted
    detections serves all thresholds. Pooled over images, precision and recall are
    taken after each detection in the order confidence, image key, det_idx,
    from running totals that add up range by range. Interpolated precision
    at recall r is the best precision at recall ≥ r, and AP averages it over
    ``recall_points`` evenly spaced recall levels.
    """
    spark = detections.sparkSession
    per_image = match_candidates(truth, detections, iou_thresholds, cell)
    # Stored, since putting rows in ranges reads them twice.
    results = stage_table(per_image.select("model", "image_key", F.inline(greedy_matches())), "outcomes")

    # One ranking serves all thresholds. Precision can only be highest at a match.
    ks = range(len(iou_thresholds))
    ranked = running_totals(results, ["model"], [F.col("neg_conf"), F.col("image_key"), F.col("det_idx")],
                            {"rank": F.lit(1), **{f"tp{k}": F.getbit("hits", F.lit(k)) for k in ks}})
    at_match = F.array(*[F.struct(F.lit(float(t)).alias("t"), F.getbit("hits", F.lit(k)).alias("hit"), F.col(f"tp{k}").alias("found"))
                         for k, t in enumerate(iou_thresholds)])
    points = ranked.select("model", "rank", F.inline(F.filter(at_match, lambda x: x["hit"] == 1)))

    levels = recall_points - 1
    n_truth = truth.count()
    best_at = (points.select("model", "t", F.floor(F.col("found") * F.lit(levels) / F.lit(max(n_truth, 1))).cast("int").alias("k"),
                             (F.col("found") / F.col("rank")).alias("precision"))
               .groupBy("model", "t", "k").agg(F.max("precision").alias("p")))
    grid = spark.createDataFrame([(m, float(t), k) for m in models for t in iou_thresholds
                                  for k in range(recall_points)], "model string, t double, k int")
    w_rev = Window.partitionBy("model", "t").orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    interp = (grid.join(best_at, ["model", "t", "k"], "left")
              .withColumn("ip", F.coalesce(F.max("p").over(w_rev), F.lit(0.0))))
    ap = interp.groupBy("model", "t").agg(F.avg("ip").alias("ap"))
    first = float(iou_thresholds[0])
    return ap.groupBy("model").agg(
        F.max(F.when(F.col("t") == first, F.col("ap"))).alias("map50"),
        F.avg("ap").alias("map50_95"))
