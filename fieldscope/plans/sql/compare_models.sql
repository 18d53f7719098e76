SELECT metric, baseline, candidate,
       CASE WHEN baseline = 0 THEN 0.0 ELSE (candidate - baseline) / baseline * 100 END AS change_pct
FROM (
  SELECT metric, max(CASE WHEN model = 'base_s640_e50' THEN v END) AS baseline,
         max(CASE WHEN model = 'tuned_s1024_e35' THEN v END) AS candidate
  FROM (
    SELECT model, 'total_fp' AS metric, CAST(sum(fp) AS DOUBLE) AS v FROM image_eval GROUP BY model
    UNION ALL SELECT model, 'total_fn', CAST(sum(fn) AS DOUBLE) FROM image_eval GROUP BY model
    UNION ALL SELECT model, 'mean_precision', avg(p) FROM (SELECT model, coalesce(tp / nullif(tp + fp, 0), 0.0) AS p, coalesce(tp / nullif(tp + fn, 0), 0.0) AS r FROM image_eval WHERE n_truth > 0) GROUP BY model
    UNION ALL SELECT model, 'mean_recall', avg(r) FROM (SELECT model, coalesce(tp / nullif(tp + fn, 0), 0.0) AS r FROM image_eval WHERE n_truth > 0) GROUP BY model
    UNION ALL SELECT model, 'mean_f1', avg(coalesce(2 * p * r / nullif(p + r, 0), 0.0)) FROM (SELECT model, coalesce(tp / nullif(tp + fp, 0), 0.0) AS p, coalesce(tp / nullif(tp + fn, 0), 0.0) AS r FROM image_eval WHERE n_truth > 0) GROUP BY model)
  GROUP BY metric)
