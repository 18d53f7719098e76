-- Shared common table expressions of the evaluation checks (DuckDB):
-- image files with keys, label lines classified, truth boxes, ingested
-- detections, evaluation detections above 0.25 and their IoU pairs.
scan AS (
  SELECT path,
         regexp_replace(regexp_extract(path, '[^/]*$'), '\.[^.]*$', '') AS image_key,
         lower(regexp_extract(regexp_extract(path, '[^/]*$'), '\.([^.]*)$', 1)) AS ext,
         size_bytes, size_bytes = 0 AS empty
  FROM image_files
  WHERE lower(regexp_extract(regexp_extract(path, '[^/]*$'), '\.([^.]*)$', 1)) IN ('png', 'jpg', 'jpeg')
),
keys AS (SELECT DISTINCT image_key FROM scan),
label_pieces AS (
  SELECT path, regexp_replace(regexp_extract(path, '[^/]*$'), '\.txt$', '') AS image_key,
         unnest(pieces) AS raw, generate_subscripts(pieces, 1) - 1 AS line_no, len(pieces) AS n_pieces
  FROM (SELECT path, string_split(content, chr(10)) AS pieces FROM label_files)
),
label_lines AS (
  SELECT path, image_key, line_no, raw, regexp_replace(raw, '\r$', '') AS text
  FROM label_pieces WHERE NOT (line_no = n_pieces - 1 AND raw = '')
),
label_tokens AS (
  SELECT *, string_split_regex(regexp_replace(text, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS tok,
         regexp_full_match(text, '\s*') AS blank
  FROM label_lines
),
label_kinds AS (
  SELECT *, CASE WHEN blank THEN 'blank'
                 WHEN len(tok) < 5 THEN 'short'
                 WHEN NOT (regexp_full_match(tok[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                       AND regexp_full_match(tok[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                       AND regexp_full_match(tok[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                       AND regexp_full_match(tok[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) THEN 'non_numeric'
                 ELSE 'valid' END AS kind
  FROM label_tokens
),
label_values AS (
  SELECT image_key, CAST(row_number() OVER (PARTITION BY path ORDER BY line_no) - 1 AS INTEGER) AS box_idx,
         CAST(tok[2] AS DOUBLE) * 1024 AS cx, CAST(tok[3] AS DOUBLE) * 1024 AS cy,
         CAST(tok[4] AS DOUBLE) * 1024 AS pw, CAST(tok[5] AS DOUBLE) * 1024 AS ph
  FROM label_kinds WHERE kind = 'valid'
),
labels AS (
  SELECT image_key, box_idx, cx - pw / 2 AS x1, cy - ph / 2 AS y1, cx + pw / 2 AS x2, cy + ph / 2 AS y2
  FROM label_values
),
truth AS (SELECT * FROM labels WHERE image_key IN (SELECT image_key FROM keys)),
dets_ing AS (
  SELECT DISTINCT ON (model, image_path, det_idx)
         model, field_id, image_path,
         regexp_replace(regexp_extract(image_path, '[^/]*$'), '\.[^.]*$', '') AS image_key,
         det_idx, x1, y1, x2, y2, conf, label, inferred_at
  FROM detections
  WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)
    AND x1 <= x2 AND y1 <= y2 AND conf > 0 AND conf <= 1
),
models AS (SELECT DISTINCT model FROM detections WHERE field_id IS NULL),
ed AS (
  SELECT * FROM dets_ing
  WHERE field_id IS NULL AND conf > 0.25 AND image_key IN (SELECT image_key FROM keys)
),
pair_parts AS (
  SELECT d.model, t.image_key, t.box_idx, d.det_idx,
         greatest(least(t.x2, d.x2) - greatest(t.x1, d.x1), 0.0)
           * greatest(least(t.y2, d.y2) - greatest(t.y1, d.y1), 0.0) AS inter,
         (t.x2 - t.x1) * (t.y2 - t.y1) AS area_t, (d.x2 - d.x1) * (d.y2 - d.y1) AS area_d
  FROM truth t JOIN ed d
    ON t.image_key = d.image_key AND d.x1 < t.x2 AND t.x1 < d.x2 AND d.y1 < t.y2 AND t.y1 < d.y2
),
pairs AS (
  SELECT model, image_key, box_idx, det_idx,
         CASE WHEN area_t + area_d - inter > 0 THEN inter / (area_t + area_d - inter) ELSE 0.0 END AS iou
  FROM pair_parts
),
truth_best AS (SELECT model, image_key, box_idx, max(iou) AS best FROM pairs GROUP BY ALL),
det_best AS (SELECT model, image_key, det_idx, max(iou) AS best FROM pairs GROUP BY ALL),
truth_models AS (
  SELECT m.model, t.*, coalesce(b.best, 0.0) AS best_iou
  FROM truth t CROSS JOIN models m
  LEFT JOIN truth_best b ON b.model = m.model AND b.image_key = t.image_key AND b.box_idx = t.box_idx
),
image_eval AS (
  SELECT m.model, k.image_key,
         CAST(coalesce(nt.n, 0) AS BIGINT) AS n_truth,
         CAST(coalesce(tp.n, 0) AS BIGINT) AS tp,
         CAST(coalesce(dc.n, 0) - coalesce(dm.n, 0) AS BIGINT) AS fp,
         CAST(coalesce(nt.n, 0) - coalesce(tp.n, 0) AS BIGINT) AS fn,
         coalesce(((2 * dc.s + dc.n) // (2 * dc.n)) / 10000.0, 0.0) AS avg_conf
  FROM models m CROSS JOIN keys k
  LEFT JOIN (SELECT image_key, count(*) AS n FROM truth GROUP BY ALL) nt ON nt.image_key = k.image_key
  LEFT JOIN (SELECT model, image_key, count(*) AS n FROM truth_best WHERE best >= 0.5 GROUP BY ALL) tp
         ON tp.model = m.model AND tp.image_key = k.image_key
  LEFT JOIN (SELECT model, image_key, count(*) AS n FROM det_best WHERE best >= 0.5 GROUP BY ALL) dm
         ON dm.model = m.model AND dm.image_key = k.image_key
  LEFT JOIN (SELECT model, image_key, count(*) AS n, sum(CAST(round(conf * 10000) AS BIGINT)) AS s
             FROM ed GROUP BY ALL) dc ON dc.model = m.model AND dc.image_key = k.image_key
),
false_pos AS (
  SELECT d.model, d.image_key, d.det_idx, d.x1, d.y1, d.x2, d.y2,
         CAST(round(CAST(d.conf AS DECIMAL(18, 4)), 4) AS DOUBLE) AS conf,
         round(coalesce(b.best, 0.0), 4) AS max_iou,
         CASE WHEN coalesce(b.best, 0.0) = 0 THEN 'hallucination' ELSE 'localization' END AS error_type
  FROM ed d LEFT JOIN det_best b ON b.model = d.model AND b.image_key = d.image_key AND b.det_idx = d.det_idx
  WHERE coalesce(b.best, 0.0) < 0.5
),
errors AS (
  SELECT model, 'FN' AS kind, image_key, box_idx AS src_idx, x1, y1, x2, y2 FROM truth_models WHERE best_iou < 0.5
  UNION ALL
  SELECT model, 'FP' AS kind, image_key, det_idx AS src_idx, x1, y1, x2, y2 FROM false_pos
),
indexed AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY model, kind, image_key ORDER BY src_idx) - 1 AS INTEGER) AS idx
  FROM errors
),
geometry AS (
  SELECT model, kind, image_key, idx, x2 - x1 AS w, y2 - y1 AS h,
         round((x2 - x1) * (y2 - y1), 2) AS area,
         CASE WHEN y2 - y1 <= 0 THEN 0.0 ELSE round((x2 - x1) / (y2 - y1), 4) END AS aspect,
         (x1 + x2) / 2 AS cx, (y1 + y2) / 2 AS cy,
         CASE WHEN (x2 - x1) * (y2 - y1) > 0 THEN log10((x2 - x1) * (y2 - y1)) END AS log_area,
         (x2 - x1) > 0 AND (y2 - y1) > 0 AS valid
  FROM indexed
)
