SELECT path, regexp_replace(regexp_extract(path, '[^/]*$'), '\.[^.]*$', '') AS image_key,
       lower(regexp_extract(regexp_extract(path, '[^/]*$'), '\.([^.]*)$', 1)) AS ext,
       size_bytes, size_bytes = 0 AS empty
FROM image_files
WHERE lower(regexp_extract(regexp_extract(path, '[^/]*$'), '\.([^.]*)$', 1)) IN ('png', 'jpg', 'jpeg')
