WITH usable AS (SELECT * FROM coco_docs WHERE images IS NOT NULL AND annotations IS NOT NULL),
imgs AS (
  SELECT DISTINCT ON (source, id) source, id, coalesce(CAST(width AS DOUBLE), 1024.0) AS img_w,
         coalesce(CAST(height AS DOUBLE), 1024.0) AS img_h
  FROM (SELECT source, unnest(images, recursive := true) FROM usable)
),
anns AS (
  SELECT DISTINCT ON (source, id) source, id AS annotation_id, image_id AS coco_image_id, bbox
  FROM (SELECT source, unnest(annotations, recursive := true) FROM usable)
  WHERE bbox IS NOT NULL AND len(bbox) = 4
),
g AS (
  SELECT a.source, a.annotation_id, a.coco_image_id, a.bbox[1] AS x, a.bbox[2] AS y, a.bbox[3] AS w, a.bbox[4] AS h, i.img_w, i.img_h
  FROM anns a JOIN imgs i ON i.source = a.source AND i.id = a.coco_image_id
)
SELECT source, annotation_id, coco_image_id, x AS x1, y AS y1, x + w AS x2, y + h AS y2,
       (x + w / 2) / img_w AS xc, (y + h / 2) / img_h AS yc, w / img_w AS wn, h / img_h AS hn,
       '0 ' || printf('%.6f', round_even((x + w / 2) / img_w, 6)) || ' ' || printf('%.6f', round_even((y + h / 2) / img_h, 6))
           || ' ' || printf('%.6f', round_even(w / img_w, 6)) || ' ' || printf('%.6f', round_even(h / img_h, 6)) AS label_line
FROM g
