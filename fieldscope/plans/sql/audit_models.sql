WITH d AS (
  SELECT DISTINCT ON (model, image_path, det_idx) * FROM detections
  WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)
    AND x1 <= x2 AND y1 <= y2 AND conf > 0 AND conf <= 1
), seen AS (
  SELECT image_path, max(field_id) AS field_id FROM detections
  WHERE model IN ('tuned_s1024_e35', 'tuned_s1024_r2') GROUP BY image_path
), s AS (
  SELECT image_path,
         count_if(model = 'tuned_s1024_e35') AS n_a, count_if(model = 'tuned_s1024_r2') AS n_b,
         sum(CASE WHEN model = 'tuned_s1024_e35' THEN CAST(round(conf * 10000) AS BIGINT) END) AS sa,
         sum(CASE WHEN model = 'tuned_s1024_r2' THEN CAST(round(conf * 10000) AS BIGINT) END) AS sb
  FROM d WHERE conf > 0.25 AND model IN ('tuned_s1024_e35', 'tuned_s1024_r2') GROUP BY image_path
)
SELECT seen.image_path, seen.field_id, CAST(coalesce(n_a, 0) AS BIGINT) AS n_a, CAST(coalesce(n_b, 0) AS BIGINT) AS n_b,
       -- Exact half-up rounding of the mean at 4 decimals, in integer arithmetic.
       ((2 * sa + n_a) // (2 * nullif(n_a, 0))) / 10000.0 AS mean_conf_a,
       ((2 * sb + n_b) // (2 * nullif(n_b, 0))) / 10000.0 AS mean_conf_b,
       CAST(coalesce(n_b, 0) - coalesce(n_a, 0) AS BIGINT) AS diff
FROM seen LEFT JOIN s ON s.image_path = seen.image_path
