SELECT model, image_key, box_idx, x1, y1, x2, y2, best_iou FROM truth_models WHERE best_iou < 0.5
