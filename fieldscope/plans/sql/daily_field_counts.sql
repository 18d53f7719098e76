SELECT field_id, capture_date, CAST(count(*) AS BIGINT) AS n_images, CAST(sum(n) AS BIGINT) AS total_count,
       avg(n) AS mean_count, CASE WHEN avg(n) = 0 THEN 0.0 ELSE stddev_pop(n) / avg(n) * 100 END AS cv
FROM (SELECT *, CAST(timezone('UTC', captured_at) AS DATE) AS capture_date FROM counts)
GROUP BY field_id, capture_date
