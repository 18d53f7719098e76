SELECT * FROM (
  SELECT model, kind, image_key, idx,
         CAST(floor(greatest(0, least(x1 - 20, 1023))) AS INTEGER) AS wx1,
         CAST(floor(greatest(0, least(y1 - 20, 1023))) AS INTEGER) AS wy1,
         CAST(floor(greatest(0, least(x2 + 20, 1023))) AS INTEGER) AS wx2,
         CAST(floor(greatest(0, least(y2 + 20, 1023))) AS INTEGER) AS wy2
  FROM indexed) WHERE wx2 > wx1 AND wy2 > wy1
