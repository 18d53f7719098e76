SELECT model, CAST(rk AS INTEGER) AS rank, image_key, errors, fp, fn, avg_conf FROM (
  SELECT *, CAST(fp + fn AS BIGINT) AS errors,
         row_number() OVER (PARTITION BY model ORDER BY fp + fn DESC, image_key) AS rk
  FROM image_eval) WHERE rk <= 1
