{manifest}
, entries AS (
  SELECT source, coco_image_id, image_id, e, pos
  FROM (SELECT source, coco_image_id, image_id,
               unnest(CAST(json(boxes) AS JSON[])) AS e, generate_subscripts(CAST(json(boxes) AS JSON[]), 1) AS pos
        FROM manifest WHERE json_type(json(boxes)) = 'ARRAY' AND json_type(json(boxes), '$[0]') IS DISTINCT FROM 'BIGINT'
              AND json_type(json(boxes), '$[0]') IS DISTINCT FROM 'DOUBLE'
              AND json_type(json(boxes), '$[0]') IS DISTINCT FROM 'UBIGINT')
), kept AS (
  SELECT source, coco_image_id, image_id, pos, CAST(e AS DOUBLE[]) AS b
  FROM entries WHERE json_type(e) = 'ARRAY' AND json_array_length(e) = 4
)
SELECT source, coco_image_id, image_id,
       CAST(row_number() OVER (PARTITION BY source, coco_image_id ORDER BY pos) - 1 AS INTEGER) AS box_idx,
       b[1] AS x, b[2] AS y, b[3] AS w, b[4] AS h
FROM kept WHERE list_count(b) = 4
