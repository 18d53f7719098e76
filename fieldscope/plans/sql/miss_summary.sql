SELECT m.model, (SELECT CAST(count(*) AS BIGINT) FROM labels) AS n_truth,
       CAST(coalesce(x.n, 0) AS BIGINT) AS n_missed,
       coalesce(100.0 * coalesce(x.n, 0) / nullif((SELECT count(*) FROM labels), 0), 0.0) AS miss_rate_pct,
       CAST(coalesce(x.imgs, 0) AS BIGINT) AS images_with_miss,
       (SELECT CAST(count(*) AS BIGINT) FROM label_files
         WHERE regexp_replace(regexp_extract(path, '[^/]*$'), '\.txt$', '') NOT IN (SELECT image_key FROM keys)) AS images_skipped
FROM models m
LEFT JOIN (SELECT model, count(*) AS n, count(DISTINCT image_key) AS imgs FROM truth_models
           WHERE best_iou < 0.1 GROUP BY model) x ON x.model = m.model
