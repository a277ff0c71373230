WITH warmth AS (
  SELECT farm_id, label, if(r.date BETWEEN '2025-06-02' AND '2025-07-20', r.date, NULL) AS day, count(*) AS readings,
         avg(greatest(10, least(temperature, 30)) - 10) AS degree_days
  FROM {{clean_readings}} r WHERE farm_id IS NOT NULL AND label IS NOT NULL AND temperature BETWEEN -30 AND 60
  GROUP BY ALL
), gaps AS (
  SELECT *, coalesce(day - lag(day) OVER plot - 1, 0) AS gap, lag(degree_days, 1, 0) OVER plot AS previous
  FROM warmth WHERE day IS NOT NULL WINDOW plot AS (PARTITION BY farm_id, label ORDER BY day)
)
SELECT farm_id, label, day AS date, readings, degree_days, gap::INT AS bridged_days,
       sum(degree_days + gap * (previous + degree_days) / 2) OVER (PARTITION BY farm_id, label ORDER BY day) AS accumulated
FROM gaps
UNION ALL
SELECT farm_id, label, NULL, readings, NULL, NULL, NULL FROM warmth WHERE day IS NULL
