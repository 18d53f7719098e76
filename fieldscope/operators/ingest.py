"""Validation and normalisation of raw inputs.

Each ingest operator returns the clean rows and has a companion that returns
the rows it refused, with a reason, so a job can store both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldscope.functions.boxes import yolo_to_corners
from fieldscope.functions.keys import extension, file_name, image_key, strip_suffix
from fieldscope.session import task_count

IMAGE_EXTENSIONS = ("png", "jpg", "jpeg")

# A decimal number token of a label line: optional sign, digits with an
# optional fraction, or a bare fraction.
DECIMAL_TOKEN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


# ---------------------------------------------------------------- image files

def scan_images(image_files: DataFrame) -> DataFrame:
    """Image files of a folder listing, with their key and lower-case extension.

    Keeps paths ending in ``.png``, ``.jpg`` or ``.jpeg`` in any case; other
    files (text, JSON, hidden files) are left out.
    """
    ext = extension("path")
    return (image_files
            .where(ext.isin(*IMAGE_EXTENSIONS))
            .select("path",
                    image_key("path").alias("image_key"),
                    ext.alias("ext"),
                    "size_bytes",
                    (F.col("size_bytes") == 0).alias("empty")))


def take_images(image_files: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` image files by file name (code-point order), ties by path."""
    ext = extension("path")
    ranked = (image_files
              .where(ext.isin(*IMAGE_EXTENSIONS))
              .select("path", file_name("path").alias("_name"), image_key("path").alias("image_key"))
              .orderBy("_name", "path")
              .limit(n))
    w = Window.orderBy("_name", "path")
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "path", "image_key")


def extension_rank(ext_col, priority=IMAGE_EXTENSIONS):
    """Position of an extension in a priority list; later than all when absent."""
    expr = F.lit(len(priority))
    for i, e in reversed(list(enumerate(priority))):
        expr = F.when(ext_col == e, F.lit(i)).otherwise(expr)
    return expr


def resolve_image_files(label_files: DataFrame, images: DataFrame,
                        priority=IMAGE_EXTENSIONS) -> DataFrame:
    """Each label file's image: the candidate of the same key whose extension
    ranks first in ``priority``, ties by path; ``missing`` when none exists.

    ``images`` are rows of :func:`scan_images`.
    """
    labels = label_files.select(strip_suffix("path", ".txt").alias("image_key"))
    cand = (images
            .select("image_key", "path", extension_rank(F.col("ext"), priority).alias("_rank"))
            .groupBy("image_key")
            .agg(F.min_by("path", F.struct("_rank", "path")).alias("image_path"),
                 F.count("*").alias("n_candidates")))
    return (labels.join(cand, "image_key", "left")
            .select("image_key", "image_path",
                    F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates"),
                    F.when(F.col("image_path").isNull(), "missing").otherwise("found").alias("status")))


def preferred_image_file(images: DataFrame, priority=IMAGE_EXTENSIONS) -> DataFrame:
    """One file per image key, chosen by extension priority then path."""
    return (images
            .select("image_key", "path", extension_rank(F.col("ext"), priority).alias("_rank"))
            .groupBy("image_key")
            .agg(F.min_by("path", F.struct("_rank", "path")).alias("image_path")))


# ---------------------------------------------------------------- label files

def _label_line_array(label_files: DataFrame) -> DataFrame:
    """Per label file, its lines as an array of structs with a classification.

    Lines are the content split at LF with a trailing CR removed; the empty
    piece after a final LF is not a line. Work stays inside each row's array,
    so no shuffle is needed to number lines; each step is one pass over the
    array, so no per-line expression is evaluated twice.
    """
    pieces = F.split(F.col("content"), "\n", -1)
    staged = (label_files.select("path", "content").repartition("path")
              .select("path", pieces.alias("_pieces"))
              .withColumn("_text", F.transform("_pieces", lambda p: F.regexp_replace(p, "\r$", "")))
              .withColumn("_tokens", F.transform("_text", lambda t: F.split(
                  F.trim(t, F.lit(" \t")), r"[ \t]+", -1))))

    def classify(tokens, i):
        text = F.col("_text")[i]
        n_tok = F.size(tokens)
        numeric = F.forall(F.slice(tokens, 2, 4), lambda t: t.rlike(DECIMAL_TOKEN))
        kind = (F.when(text.rlike(r"^\s*$"), F.lit("blank"))
                .when(n_tok < 5, F.lit("short"))
                .when(~numeric, F.lit("non_numeric"))
                .otherwise(F.lit("valid")))
        return F.struct(i.alias("line_no"), F.col("_pieces")[i].alias("raw"), text.alias("text"),
                        tokens.alias("tokens"), n_tok.alias("n_tokens"), kind.alias("kind"))

    n = F.size("_pieces")
    lines = F.filter(F.transform("_tokens", classify), lambda l: ~((l["line_no"] == n - 1) & (l["raw"] == "")))
    return staged.select("path", lines.alias("lines"))


def ingest_labels(label_files: DataFrame, width: float = 1024.0, height: float = 1024.0) -> DataFrame:
    """One truth box per valid label line, in pixel corners.

    A line is valid with at least 5 tokens (runs of spaces or tabs separate
    them) whose tokens 2 to 5 are decimal numbers; the class and any tokens
    after the fifth are ignored. ``box_idx`` numbers the valid lines of a file
    in file order. Blank lines are ignored and an empty file gives no rows.
    """
    arr = _label_line_array(label_files)
    valid = F.filter(F.col("lines"), lambda l: l["kind"] == "valid")
    exploded = arr.select(strip_suffix("path", ".txt").alias("image_key"),
                          F.posexplode(valid).alias("box_idx", "line"))
    t = F.col("line.tokens")
    xc, yc, w, h = (F.get(t, i).cast("double") for i in (1, 2, 3, 4))
    x1, y1, x2, y2 = yolo_to_corners(xc, yc, w, h, width, height)
    return exploded.select("image_key", F.col("box_idx").cast("int"),
                           x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"))


def label_quarantine(label_files: DataFrame) -> DataFrame:
    """Non-blank label lines that cannot be parsed: path, 1-based line number, text, reason."""
    arr = _label_line_array(label_files)
    bad = F.filter(F.col("lines"), lambda l: l["kind"].isin("short", "non_numeric"))
    return (arr.select("path", F.explode(bad).alias("line"))
            .select("path", (F.col("line.line_no") + 1).alias("line_no"),
                    F.col("line.text").alias("text"), F.col("line.kind").alias("reason")))


def label_line_audit(label_files: DataFrame) -> DataFrame:
    """Per label file, how many lines are valid, blank, short or non-numeric.

    ``n_extra`` counts valid lines with more than five tokens. The counts
    always satisfy ``n_lines = n_blank + n_short + n_non_numeric + n_valid``.
    """
    arr = _label_line_array(label_files)
    lines = F.col("lines")

    def count(pred):
        return F.size(F.filter(lines, pred)).cast("bigint")

    return arr.select(
        "path",
        F.size(lines).cast("bigint").alias("n_lines"),
        count(lambda l: l["kind"] == "blank").alias("n_blank"),
        count(lambda l: l["kind"] == "short").alias("n_short"),
        count(lambda l: l["kind"] == "non_numeric").alias("n_non_numeric"),
        count(lambda l: l["kind"] == "valid").alias("n_valid"),
        count(lambda l: (l["kind"] == "valid") & (l["n_tokens"] > 5)).alias("n_extra"),
    )


# ----------------------------------------------------------------- detections

DETECTION_COLUMNS = ["model", "field_id", "image_path", "image_key", "det_idx",
                     "x1", "y1", "x2", "y2", "conf", "label", "inferred_at"]


def _finite(c):
    return F.abs(c) < F.lit(float("inf"))


def detection_problem():
    """Reason a raw detection row is invalid, null when it is valid."""
    x1, y1, x2, y2, conf = (F.col(c) for c in ("x1", "y1", "x2", "y2", "conf"))
    return (F.when(~(_finite(x1) & _finite(y1) & _finite(x2) & _finite(y2)), F.lit("non_finite_corner"))
            .when(~((x1 <= x2) & (y1 <= y2)), F.lit("inverted_box"))
            .when(~((conf > 0) & (conf <= 1)), F.lit("conf_out_of_range"))
            .when(conf.isNull(), F.lit("missing_conf")))


def ingest_detections(detections: DataFrame, where=None, by_image: bool = False) -> DataFrame:
    """Valid detections, one row per ``(model, image_path, det_idx)``.

    Repeated rows (retried writes) are copies, so any one is kept, and a
    filter on any column gives the same rows before or after the
    de-duplication; ``where`` is applied first, with the validity check, so
    both reach the scan and filtered rows never enter the shuffle. The
    de-duplication is a hash aggregate with a map-side phase, so heavily
    repeated images collapse before shuffling. Jobs that go on image by image
    set ``by_image``: all rows of an image key are brought together at once, and
    neither the de-duplication nor joins on the key shuffle them again. The number
    of tasks is fixed then: matching boxes takes a task many times the room of the boxes
    themselves, by whose size Spark would put too many images in one.
    """
    if where is not None:
        detections = detections.where(where)
    valid = detections.where(detection_problem().isNull())
    key = ["model", "image_path", "det_idx"]
    if by_image:
        once = valid.withColumn("image_key", image_key("image_path")).repartition(task_count(valid), "image_key").dropDuplicates(["image_key", *key])
    else:
        once = valid.dropDuplicates(key).withColumn("image_key", image_key("image_path"))
    return once.select(*DETECTION_COLUMNS)


def detection_quarantine(detections: DataFrame) -> DataFrame:
    """Distinct invalid detection rows with the reason they were refused."""
    return (detections
            .withColumn("reason", detection_problem())
            .where(F.col("reason").isNotNull())
            .dropDuplicates(["model", "image_path", "det_idx"]))


# -------------------------------------------------------------- flight images

FLIGHT_COLUMNS = ["image_path", "flight_id", "field_id", "captured_at", "uploaded_at",
                  "width", "height", "size_bytes"]


def distinct_flight_images(flight_images: DataFrame) -> DataFrame:
    """One row per uploaded image; repeated upload rows are copies."""
    return flight_images.dropDuplicates(["image_path"]).select(*FLIGHT_COLUMNS)


def ingest_flight_images(flight_images: DataFrame, fields: DataFrame) -> DataFrame:
    """Uploads of registered fields, one row per image, with the upload delay in seconds."""
    registered = fields.select("field_id").distinct()
    delay = F.floor((F.unix_micros("uploaded_at") - F.unix_micros("captured_at")) / F.lit(1_000_000))
    return (distinct_flight_images(flight_images)
            .join(registered, "field_id", "left_semi")
            .select(*FLIGHT_COLUMNS, delay.cast("bigint").alias("delay_s")))


def flight_image_quarantine(flight_images: DataFrame, fields: DataFrame) -> DataFrame:
    """Uploads whose field is not in the registry."""
    registered = fields.select("field_id").distinct()
    return (distinct_flight_images(flight_images)
            .join(registered, "field_id", "left_anti")
            .select(*FLIGHT_COLUMNS, F.lit("unregistered_field").alias("reason")))
