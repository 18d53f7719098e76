SELECT s.field_id, c.region, s.n_images, s.total_count, s.mean_count, s.cv,
       CASE WHEN s.cv < 15 THEN 'Green' WHEN s.cv <= 30 THEN 'Yellow' ELSE 'Red' END AS health,
       round(s.mean_count / c.tile_area_m2 * c.grains_per_head * (c.tgw_grams / 1000) * 10000 / 1e6, 4) AS yield_t_ha,
       round(s.mean_count / c.tile_area_m2 * c.grains_per_head * (c.tgw_grams / 1000) * 10000 / 1e6, 4) * c.price_per_tonne AS revenue_per_ha,
       c.currency
FROM (SELECT field_id, CAST(count(*) AS BIGINT) AS n_images, CAST(sum(n) AS BIGINT) AS total_count,
             avg(n) AS mean_count,
             CASE WHEN avg(n) = 0 THEN 0.0 ELSE stddev_pop(n) / avg(n) * 100 END AS cv
      FROM counts GROUP BY field_id) s
LEFT JOIN constants c ON c.field_id = s.field_id
