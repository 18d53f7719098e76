SELECT CAST(row_number() OVER (ORDER BY name COLLATE "C", path COLLATE "C") AS INTEGER) AS rank, path, image_key
FROM (SELECT path, regexp_extract(path, '[^/]*$') AS name,
             regexp_replace(regexp_extract(path, '[^/]*$'), '\.[^.]*$', '') AS image_key
      FROM image_files
      WHERE lower(regexp_extract(regexp_extract(path, '[^/]*$'), '\.([^.]*)$', 1)) IN ('png', 'jpg', 'jpeg'))
QUALIFY rank <= 20
