SELECT u.model, u.image_key, CAST(coalesce(t.n_truth, 0) AS BIGINT) AS n_truth,
       CAST(greatest(coalesce(t.n_truth, 0) - coalesce(fn.n, 0), 0) AS BIGINT) AS tp,
       CAST(coalesce(fp.n, 0) AS BIGINT) AS fp, CAST(coalesce(fn.n, 0) AS BIGINT) AS fn,
       coalesce(((2 * fp.s + fp.n) // (2 * fp.n)) / 10000.0, 0.0) AS avg_conf
FROM (
  SELECT DISTINCT model, image_key FROM (
    SELECT m.model, regexp_replace(regexp_extract(f.path, '[^/]*$'), '\.txt$', '') AS image_key
    FROM label_files f CROSS JOIN models m
    UNION ALL SELECT model, image_key FROM truth_models WHERE best_iou < 0.1
    UNION ALL SELECT model, image_key FROM false_pos)) u
LEFT JOIN (SELECT image_key, count_if(kind <> 'blank') AS n_truth FROM label_kinds GROUP BY image_key) t
  ON t.image_key = u.image_key
LEFT JOIN (SELECT model, image_key, count(*) AS n FROM truth_models WHERE best_iou < 0.1 GROUP BY ALL) fn
  ON fn.model = u.model AND fn.image_key = u.image_key
LEFT JOIN (SELECT model, image_key, count(*) AS n, sum(CAST(round(conf * 10000) AS BIGINT)) AS s FROM false_pos GROUP BY ALL) fp
  ON fp.model = u.model AND fp.image_key = u.image_key
