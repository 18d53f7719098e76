-- Label file lines split at LF, trailing CR removed, final empty piece
-- dropped, tokenised and classified as blank, short, non_numeric or valid.
WITH label_pieces AS (
  SELECT path, unnest(pieces) AS raw, generate_subscripts(pieces, 1) - 1 AS line_no, len(pieces) AS n_pieces
  FROM (SELECT path, string_split(content, chr(10)) AS pieces FROM label_files)
), label_lines AS (
  SELECT path, line_no, raw, regexp_replace(raw, '\r$', '') AS text
  FROM label_pieces WHERE NOT (line_no = n_pieces - 1 AND raw = '')
), label_tokens AS (
  SELECT *, string_split_regex(regexp_replace(text, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS tok,
         regexp_full_match(text, '\s*') AS blank
  FROM label_lines
), label_kinds AS (
  SELECT *, CASE WHEN blank THEN 'blank'
                 WHEN len(tok) < 5 THEN 'short'
                 WHEN NOT (regexp_full_match(tok[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                       AND regexp_full_match(tok[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                       AND regexp_full_match(tok[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                       AND regexp_full_match(tok[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) THEN 'non_numeric'
                 ELSE 'valid' END AS kind
  FROM label_tokens
)
