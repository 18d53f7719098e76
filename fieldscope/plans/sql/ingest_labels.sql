{label_lines}
SELECT image_key, box_idx, cx - pw / 2 AS x1, cy - ph / 2 AS y1, cx + pw / 2 AS x2, cy + ph / 2 AS y2
FROM (SELECT regexp_replace(regexp_extract(path, '[^/]*$'), '\.txt$', '') AS image_key,
             CAST(row_number() OVER (PARTITION BY path ORDER BY line_no) - 1 AS INTEGER) AS box_idx,
             CAST(tok[2] AS DOUBLE) * 1024 AS cx, CAST(tok[3] AS DOUBLE) * 1024 AS cy,
             CAST(tok[4] AS DOUBLE) * 1024 AS pw, CAST(tok[5] AS DOUBLE) * 1024 AS ph
      FROM label_kinds WHERE kind = 'valid')
