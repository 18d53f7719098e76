SELECT g.model, g.kind, g.image_key, g.idx, g.area, c.cap, least(g.area, c.cap) AS area_capped
FROM geometry g JOIN (
  SELECT model, max(p) AS cap FROM (SELECT model, kind, quantile_cont(area, 0.99) AS p FROM geometry WHERE valid GROUP BY ALL)
  GROUP BY model) c ON c.model = g.model
WHERE g.valid
