SELECT u.field_id, CAST(count(*) AS BIGINT) AS n_images, avg(coalesce(p.n, 0)) AS mean_prod,
       avg(coalesce(s.n, 0)) AS mean_shadow, avg(coalesce(s.n, 0)) - avg(coalesce(p.n, 0)) AS mean_diff,
       CAST(max(abs(coalesce(s.n, 0) - coalesce(p.n, 0))) AS BIGINT) AS max_abs_diff
FROM uploads u
LEFT JOIN (SELECT image_path, count(*) AS n FROM suppressed WHERE model = 'tuned_s1024_e35' GROUP BY ALL) p
  ON p.image_path = u.image_path
LEFT JOIN (SELECT image_path, count(*) AS n FROM suppressed WHERE model = 'tuned_s1024_r2' GROUP BY ALL) s
  ON s.image_path = u.image_path
WHERE u.image_path IN (SELECT image_path FROM detections WHERE model = 'tuned_s1024_r2')
GROUP BY u.field_id
