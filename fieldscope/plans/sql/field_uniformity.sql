SELECT field_id, count(*) AS n_images, avg(n) AS mean_count,
       CASE WHEN avg(n) = 0 THEN 0.0 ELSE stddev_pop(n) / avg(n) * 100 END AS cv
FROM counts GROUP BY field_id
