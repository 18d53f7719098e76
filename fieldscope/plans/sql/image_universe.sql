SELECT model, image_key, bool_or(src = 'l') AS in_labels, bool_or(src = 'n') AS has_fn, bool_or(src = 'p') AS has_fp
FROM (
  SELECT m.model, regexp_replace(regexp_extract(f.path, '[^/]*$'), '\.txt$', '') AS image_key, 'l' AS src
  FROM label_files f CROSS JOIN models m
  UNION ALL SELECT model, image_key, 'n' FROM truth_models WHERE best_iou < 0.1
  UNION ALL SELECT model, image_key, 'p' FROM false_pos)
GROUP BY ALL
