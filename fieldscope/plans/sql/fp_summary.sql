SELECT m.model, CAST(coalesce(x.n, 0) AS BIGINT) AS n_fp, CAST(coalesce(x.nh, 0) AS BIGINT) AS n_hallucination,
       CAST(coalesce(x.nl, 0) AS BIGINT) AS n_localization, CAST(coalesce(x.imgs, 0) AS BIGINT) AS images_with_fp,
       (SELECT CAST(count(*) AS BIGINT) FROM keys) AS n_images,
       coalesce(100.0 * coalesce(x.imgs, 0) / nullif((SELECT count(*) FROM keys), 0), 0.0) AS share_images_pct
FROM models m
LEFT JOIN (SELECT model, count(*) AS n, count_if(error_type = 'hallucination') AS nh,
                  count_if(error_type = 'localization') AS nl, count(DISTINCT image_key) AS imgs
           FROM false_pos GROUP BY model) x ON x.model = m.model
