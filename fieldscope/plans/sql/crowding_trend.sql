SELECT model, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(n_truth) > 0 THEN regr_slope(fn, n_truth) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(n_truth) > 0 THEN regr_intercept(fn, n_truth) END AS intercept
FROM image_eval GROUP BY model
