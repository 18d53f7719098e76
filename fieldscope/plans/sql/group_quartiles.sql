SELECT 'avg_conf' AS variable, model, CAST(NULL AS VARCHAR) AS kind, CAST(count(*) AS BIGINT) AS n, min(avg_conf) AS min_v,
       quantile_cont(avg_conf, 0.25) AS q1, quantile_cont(avg_conf, 0.5) AS median, quantile_cont(avg_conf, 0.75) AS q3,
       max(avg_conf) AS max_v
FROM image_eval WHERE avg_conf > 0 GROUP BY model
UNION ALL
SELECT 'fp', model, NULL, count(*), min(fp), quantile_cont(fp, 0.25), quantile_cont(fp, 0.5), quantile_cont(fp, 0.75), max(fp)
FROM image_eval GROUP BY model
UNION ALL
SELECT 'area', model, kind, count(*), min(area), quantile_cont(area, 0.25), quantile_cont(area, 0.5),
       quantile_cont(area, 0.75), max(area)
FROM geometry WHERE valid GROUP BY model, kind
