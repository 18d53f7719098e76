-- Manifest rows of usable COCO documents (DuckDB), shared by the dataset checks.
WITH usable AS (SELECT * FROM coco_docs WHERE images IS NOT NULL AND annotations IS NOT NULL),
imgs AS (
  SELECT DISTINCT ON (source, id) source, id AS coco_image_id, file_name, width, height
  FROM (SELECT source, unnest(images, recursive := true) FROM usable)
),
anns AS (
  SELECT source, a.image_id AS coco_image_id, a.bbox AS bbox, pos
  FROM (SELECT source, unnest(annotations) AS a, generate_subscripts(annotations, 1) AS pos FROM usable)
),
manifest AS (
  SELECT regexp_replace(i.file_name, '\.[^.]*$', '') AS image_id, i.coco_image_id, i.source,
         i.source || '/' || i.file_name AS path, i.width, i.height,
         CAST(coalesce(len(b.boxes), 0) AS INTEGER) AS bbox_count,
         coalesce(to_json(b.boxes)::VARCHAR, '[]') AS boxes
  FROM imgs i LEFT JOIN (SELECT source, coco_image_id, list(bbox ORDER BY pos) AS boxes FROM anns GROUP BY ALL) b
    ON b.source = i.source AND b.coco_image_id = i.coco_image_id
)
