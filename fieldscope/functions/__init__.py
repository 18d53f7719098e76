"""Column expressions shared by the operators: box algebra, keys and rounding."""

from fieldscope.functions.boxes import (
    box_area,
    coco_to_corners,
    coco_to_yolo,
    crop_window,
    iou,
    overlaps,
    yolo_label_line,
    yolo_to_corners,
)
from fieldscope.functions.keys import extension, file_name, image_key, strip_suffix
from fieldscope.functions.numeric import round_half_up, safe_ratio

__all__ = [
    "box_area", "coco_to_corners", "coco_to_yolo", "crop_window", "iou", "overlaps",
    "yolo_label_line", "yolo_to_corners", "extension", "file_name", "image_key",
    "strip_suffix", "round_half_up", "safe_ratio",
]
