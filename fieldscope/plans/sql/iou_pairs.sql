SELECT d.model, t.image_key, t.box_idx, d.det_idx,
       CASE WHEN (t.x2 - t.x1) * (t.y2 - t.y1) + (d.x2 - d.x1) * (d.y2 - d.y1)
                 - greatest(least(t.x2, d.x2) - greatest(t.x1, d.x1), 0.0) * greatest(least(t.y2, d.y2) - greatest(t.y1, d.y1), 0.0) > 0
            THEN greatest(least(t.x2, d.x2) - greatest(t.x1, d.x1), 0.0) * greatest(least(t.y2, d.y2) - greatest(t.y1, d.y1), 0.0)
                 / ((t.x2 - t.x1) * (t.y2 - t.y1) + (d.x2 - d.x1) * (d.y2 - d.y1)
                    - greatest(least(t.x2, d.x2) - greatest(t.x1, d.x1), 0.0) * greatest(least(t.y2, d.y2) - greatest(t.y1, d.y1), 0.0))
            ELSE 0.0 END AS iou
FROM labels t JOIN (SELECT * FROM dets_ing WHERE field_id IS NULL AND conf > 0.25) d
  ON t.image_key = d.image_key AND least(t.x2, d.x2) > greatest(t.x1, d.x1) AND least(t.y2, d.y2) > greatest(t.y1, d.y1)
