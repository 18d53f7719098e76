SELECT model, kind, CAST(least(greatest(floor(cx / 64), 0), 15) AS INTEGER) AS cell_x,
       CAST(least(greatest(floor(cy / 64), 0), 15) AS INTEGER) AS cell_y, CAST(count(*) AS BIGINT) AS count
FROM geometry WHERE valid GROUP BY ALL
