SELECT model, image_key, p AS precision, r AS recall, coalesce(2 * p * r / nullif(p + r, 0), 0.0) AS f1 FROM (
  SELECT model, image_key, coalesce(tp / nullif(tp + fp, 0), 0.0) AS p, coalesce(tp / nullif(tp + fn, 0), 0.0) AS r
  FROM image_eval WHERE n_truth > 0)
