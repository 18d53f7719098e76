WITH scan AS (
  SELECT path, regexp_replace(regexp_extract(path, '[^/]*$'), '\.[^.]*$', '') AS image_key,
         lower(regexp_extract(regexp_extract(path, '[^/]*$'), '\.([^.]*)$', 1)) AS ext
  FROM image_files
  WHERE lower(regexp_extract(regexp_extract(path, '[^/]*$'), '\.([^.]*)$', 1)) IN ('png', 'jpg', 'jpeg')
), cand AS (
  SELECT image_key, arg_min(path, struct_pack(r := CASE ext WHEN 'png' THEN 0 WHEN 'jpg' THEN 1 ELSE 2 END, p := path)) AS image_path,
         count(*) AS n
  FROM scan GROUP BY image_key
)
SELECT l.image_key, c.image_path, CAST(coalesce(c.n, 0) AS BIGINT) AS n_candidates,
       CASE WHEN c.image_path IS NULL THEN 'missing' ELSE 'found' END AS status
FROM (SELECT regexp_replace(regexp_extract(path, '[^/]*$'), '\.txt$', '') AS image_key FROM label_files) l
LEFT JOIN cand c ON c.image_key = l.image_key
