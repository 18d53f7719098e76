SELECT run_id, epoch AS best_epoch, map50, map50_95, map50 - map50_95 AS gap, map50 - map50_95 > 0.30 AS flagged
FROM (SELECT * FROM training_epochs
      QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1)
WHERE map50_95 IS NOT NULL AND NOT isnan(map50_95)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY map50_95 DESC, epoch) = 1
