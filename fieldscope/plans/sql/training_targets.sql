{manifest}
, kept AS (
  SELECT source, coco_image_id, list([b[1], b[2], b[1] + b[3], b[2] + b[4]] ORDER BY pos) AS boxes
  FROM (SELECT source, coco_image_id, bbox AS b, pos FROM anns
        WHERE bbox IS NOT NULL AND len(bbox) = 4 AND list_count(bbox) = 4)
  GROUP BY ALL
), t AS (
  SELECT m.*, coalesce(k.boxes, CAST([] AS DOUBLE[][])) AS bx
  FROM manifest m LEFT JOIN kept k ON k.source = m.source AND k.coco_image_id = m.coco_image_id
)
SELECT CAST(row_number() OVER (ORDER BY source, coco_image_id) - 1 AS BIGINT) AS idx, source, coco_image_id, image_id,
       path, bx AS boxes, list_transform(bx, lambda b: CAST(1 AS BIGINT)) AS labels,
       list_transform(bx, lambda b: (b[3] - b[1]) * (b[4] - b[2])) AS area,
       list_transform(bx, lambda b: CAST(0 AS BIGINT)) AS iscrowd
FROM t
