-- Each plot's smoothed temperature and humidity up to 10 July, for each of the ten days after it.
WITH days AS (
  SELECT farm_id, label, date, avg(temperature) AS t, avg(humidity) AS h
  FROM {{plot_readings}}
  WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND date <= DATE '2025-07-10'
  GROUP BY ALL
), clipped AS (
  SELECT farm_id, label, 0.5 ** ((max(date) OVER plot - date) / 7) AS weight,
         greatest(least(t, median(t) OVER plot + 4 * mad(t) OVER plot),
                  median(t) OVER plot - 4 * mad(t) OVER plot) AS t,
         greatest(least(h, median(h) OVER plot + 4 * mad(h) OVER plot),
                  median(h) OVER plot - 4 * mad(h) OVER plot) AS h
  FROM days WINDOW plot AS (PARTITION BY farm_id, label)
)
SELECT farm_id, label, DATE '2025-07-10' + unnest(range(1, 11))::INT AS date,
       sum(t * weight) / sum(weight) AS "temp", sum(h * weight) / sum(weight) AS humidity
FROM clipped
GROUP BY farm_id, label
