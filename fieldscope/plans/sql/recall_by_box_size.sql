SELECT model, CASE WHEN (x2 - x1) * (y2 - y1) < 1024 THEN 'small' ELSE 'other' END AS size,
       CAST(count(*) AS BIGINT) AS n_truth, CAST(count_if(best_iou >= 0.5) AS BIGINT) AS n_matched,
       count_if(best_iou >= 0.5) / count(*) AS recall
FROM truth_models GROUP BY ALL
