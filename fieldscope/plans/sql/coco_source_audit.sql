WITH img AS (SELECT source, unnest(images).id AS id FROM coco_docs WHERE images IS NOT NULL),
ann AS (SELECT source, unnest(annotations, recursive := true) FROM coco_docs WHERE annotations IS NOT NULL)
SELECT d.source,
       CASE WHEN d.images IS NULL AND d.annotations IS NULL THEN 'no_json'
            WHEN d.images IS NULL OR d.annotations IS NULL THEN 'not_coco' ELSE 'ok' END AS status,
       CAST(coalesce(len(d.images), 0) AS BIGINT) AS n_images,
       CAST(coalesce((SELECT count(DISTINCT id) FROM img WHERE img.source = d.source), 0) AS BIGINT) AS n_distinct_images,
       CAST(coalesce(len(d.annotations), 0) AS BIGINT) AS n_annotations,
       CAST((SELECT count(*) FROM ann a WHERE a.source = d.source
             AND NOT EXISTS (SELECT 1 FROM img i WHERE i.source = a.source AND i.id = a.image_id)) AS BIGINT) AS n_orphans,
       CAST((SELECT count(*) FROM ann a WHERE a.source = d.source AND (a.bbox IS NULL OR len(a.bbox) <> 4)) AS BIGINT) AS n_bad_boxes
FROM coco_docs d
