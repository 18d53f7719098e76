{manifest}
SELECT coalesce(source, '*') AS source, CAST(count(*) AS BIGINT) AS n_images, CAST(sum(bbox_count) AS BIGINT) AS n_boxes,
       avg(bbox_count) AS mean_boxes, stddev_samp(bbox_count) AS sd_boxes, CAST(max(bbox_count) AS INTEGER) AS max_boxes
FROM manifest GROUP BY ROLLUP (source)
