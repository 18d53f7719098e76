, series AS (
  SELECT model, kind, 'area' AS variable, area AS v FROM geometry WHERE valid
  UNION ALL SELECT model, kind, 'aspect', aspect FROM geometry WHERE valid
  UNION ALL SELECT model, 'image', 'fp', CAST(fp AS DOUBLE) FROM image_eval
  UNION ALL SELECT model, 'image', 'fn', CAST(fn AS DOUBLE) FROM image_eval
), st AS (
  SELECT model, kind, variable, count(v) AS n, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 30 AS w
  FROM series GROUP BY ALL
), binned AS (
  SELECT s.model, s.kind, s.variable, CAST(least(floor((s.v - st.lo) / st.w), 29) AS INTEGER) AS bin, count(*) AS c
  FROM series s JOIN st USING (model, kind, variable) WHERE st.hi > st.lo GROUP BY ALL
)
SELECT st.model, st.kind, st.variable, CAST(b.bin AS INTEGER) AS bin, st.lo + b.bin * st.w AS bin_lo,
       st.lo + (b.bin + 1) * st.w AS bin_hi, CAST(coalesce(x.c, 0) AS BIGINT) AS count,
       coalesce(x.c, 0) / (st.n * st.w) AS density
FROM st CROSS JOIN (SELECT range AS bin FROM range(30)) b
LEFT JOIN binned x ON x.model = st.model AND x.kind = st.kind AND x.variable = st.variable AND x.bin = b.bin
WHERE st.hi > st.lo
UNION ALL
SELECT model, kind, variable, 0, lo, lo, CAST(n AS BIGINT), CAST(NULL AS DOUBLE) FROM st WHERE hi = lo AND n > 0
