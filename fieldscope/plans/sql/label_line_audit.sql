{label_lines}
SELECT f.path, CAST(coalesce(a.n, 0) AS BIGINT) AS n_lines, CAST(coalesce(a.nb, 0) AS BIGINT) AS n_blank,
       CAST(coalesce(a.ns, 0) AS BIGINT) AS n_short, CAST(coalesce(a.nn, 0) AS BIGINT) AS n_non_numeric,
       CAST(coalesce(a.nv, 0) AS BIGINT) AS n_valid, CAST(coalesce(a.ne, 0) AS BIGINT) AS n_extra
FROM label_files f LEFT JOIN (
  SELECT path, count(*) AS n, count_if(kind = 'blank') AS nb, count_if(kind = 'short') AS ns,
         count_if(kind = 'non_numeric') AS nn, count_if(kind = 'valid') AS nv,
         count_if(kind = 'valid' AND len(tok) > 5) AS ne
  FROM label_kinds GROUP BY path) a ON a.path = f.path
