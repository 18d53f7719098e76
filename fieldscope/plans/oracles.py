"""Check SQL (DuckDB dialect) stating what several jobs return.

Each statement runs over the raw tables registered as views under their own
names. Shared inputs live in ``sql/evaluation_inputs.sql`` and
``sql/field_inputs.sql``; each query's final select is ``sql/<name>.sql``.
The statements are checks of the jobs, written independently of them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

EVALUATION_QUERIES = ["evaluate_images", "false_negatives", "classify_false_positives", "evaluation_summary",
                      "miss_summary", "fp_summary", "iou_pairs", "recall_by_box_size", "hardest_images",
                      "image_metrics", "index_errors", "error_box_geometry", "crop_windows", "error_heatmap",
                      "group_quartiles", "cap_outliers", "severity_profile", "crowding_trend", "compare_models",
                      "image_universe", "reconstruct_eval", "error_histograms"]
FIELD_QUERIES = ["suppress_duplicates", "detection_counts", "field_constants", "field_uniformity",
                 "field_report", "flight_report", "daily_field_counts", "shadow_gap_by_field"]
STANDALONE_QUERIES = ["coco_source_audit", "build_manifest", "annotation_geometry", "dataset_profile",
                      "scan_images", "take_images", "label_line_audit", "ingest_labels", "ingest_detections",
                      "training_log_clean", "best_epoch", "ingest_flight_images", "audit_models",
                      "resolve_image_files", "parse_manifest_boxes", "training_targets"]


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def statement(name: str) -> str:
    """The full DuckDB statement of query ``name``."""
    text = _read(name)
    for fragment in ("label_lines", "manifest"):
        text = text.replace("{" + fragment + "}", _strip_comments(_read(fragment)))
    if name in EVALUATION_QUERIES:
        return "WITH " + _strip_comments(_read("evaluation_inputs")) + "\n" + text
    if name in FIELD_QUERIES:
        return "WITH RECURSIVE " + _strip_comments(_read("field_inputs")) + "\n" + text
    return text


def _available() -> list[str]:
    return [n for n in EVALUATION_QUERIES + FIELD_QUERIES + STANDALONE_QUERIES
            if (SQL_DIR / f"{n}.sql").exists()]


ORACLE_SQL = {name: statement(name) for name in _available()}
