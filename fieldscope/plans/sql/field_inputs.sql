-- Shared common table expressions of the field analytics checks (DuckDB):
-- ingested detections, greedy suppression as a recursive walk over each
-- image's ranked boxes, per-upload head counts and effective constants.
dets_ing AS (
  SELECT DISTINCT ON (model, image_path, det_idx)
         model, field_id, image_path, det_idx, x1, y1, x2, y2, conf
  FROM detections
  WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)
    AND x1 <= x2 AND y1 <= y2 AND conf > 0 AND conf <= 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model, image_path ORDER BY conf DESC, det_idx) AS rk
  FROM dets_ing WHERE conf > 0.45
),
walk AS (
  SELECT model, image_path, rk,
         [struct_pack(det_idx := det_idx, x1 := x1, y1 := y1, x2 := x2, y2 := y2)] AS kept
  FROM ranked WHERE rk = 1
  UNION ALL
  SELECT w.model, w.image_path, r.rk,
         CASE WHEN list_bool_or(list_transform(w.kept, lambda k:
                (greatest(least(k.x2, r.x2) - greatest(k.x1, r.x1), 0.0) * greatest(least(k.y2, r.y2) - greatest(k.y1, r.y1), 0.0))
                / nullif((k.x2 - k.x1) * (k.y2 - k.y1) + (r.x2 - r.x1) * (r.y2 - r.y1)
                  - greatest(least(k.x2, r.x2) - greatest(k.x1, r.x1), 0.0) * greatest(least(k.y2, r.y2) - greatest(k.y1, r.y1), 0.0), 0)
                > 0.5))
              THEN w.kept
              ELSE list_append(w.kept, struct_pack(det_idx := r.det_idx, x1 := r.x1, y1 := r.y1, x2 := r.x2, y2 := r.y2))
         END
  FROM walk w JOIN ranked r ON r.model = w.model AND r.image_path = w.image_path AND r.rk = w.rk + 1
),
kept AS (
  SELECT model, image_path, unnest(kept, recursive := true) FROM (
    SELECT model, image_path, kept FROM walk
    QUALIFY rk = max(rk) OVER (PARTITION BY model, image_path))
),
suppressed AS (
  SELECT d.model, d.image_path, d.det_idx, d.field_id, d.x1, d.y1, d.x2, d.y2, d.conf
  FROM kept k JOIN dets_ing d ON d.model = k.model AND d.image_path = k.image_path AND d.det_idx = k.det_idx
),
uploads AS (SELECT DISTINCT ON (image_path) * FROM flight_images),
counts AS (
  SELECT u.image_path, u.field_id, u.flight_id, u.captured_at, CAST(coalesce(c.n, 0) AS BIGINT) AS n
  FROM uploads u LEFT JOIN (SELECT image_path, count(*) AS n FROM suppressed
                            WHERE model = 'tuned_s1024_e35' GROUP BY ALL) c ON c.image_path = u.image_path
),
presets(region, tgw_grams, grains_per_head, price_per_tonne, currency) AS (VALUES
  ('Armenia', 40.0, 38, 210.0, 'AMD'), ('United States', 46.0, 42, 245.0, 'USD'),
  ('Ukraine', 44.0, 45, 225.0, 'UAH'), ('India', 38.0, 35, 195.0, 'INR'),
  ('China', 42.0, 40, 230.0, 'CNY'), ('France', 50.0, 44, 255.0, 'EUR'),
  ('Australia', 43.0, 38, 240.0, 'AUD'), ('Canada', 48.0, 40, 250.0, 'CAD'),
  ('Russia', 41.0, 38, 215.0, 'RUB'), ('Argentina', 44.0, 42, 220.0, 'ARS'),
  ('Custom Setup', 42.0, 40, 220.0, 'USD')
),
field_ids AS (SELECT field_id FROM fields UNION SELECT field_id FROM flight_images),
constants AS (
  SELECT i.field_id, coalesce(p.region, 'Custom Setup') AS region,
         CAST(coalesce(f.tgw_grams, p.tgw_grams, 42.0) AS DOUBLE) AS tgw_grams,
         CAST(coalesce(f.grains_per_head, p.grains_per_head, 40) AS INTEGER) AS grains_per_head,
         CAST(coalesce(f.price_per_tonne, p.price_per_tonne, 220.0) AS DOUBLE) AS price_per_tonne,
         coalesce(f.currency, p.currency, 'USD') AS currency,
         CAST(coalesce(f.tile_area_m2, 0.5) AS DOUBLE) AS tile_area_m2
  FROM field_ids i LEFT JOIN fields f ON f.field_id = i.field_id
  LEFT JOIN presets p ON lower(p.region) = lower(trim(f.region))
  WHERE i.field_id IS NOT NULL
)
