SELECT DISTINCT ON (model, image_path, det_idx)
       model, field_id, image_path, regexp_replace(regexp_extract(image_path, '[^/]*$'), '\.[^.]*$', '') AS image_key,
       det_idx, x1, y1, x2, y2, conf, label, inferred_at
FROM detections
WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)
  AND x1 <= x2 AND y1 <= y2 AND conf > 0 AND conf <= 1
