SELECT first(reading_id ORDER BY ts, reading_id) AS first_reading_id, farm_id, label,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS readings, temperature, humidity
FROM (SELECT *, row_number() OVER (PARTITION BY farm_id, label ORDER BY ts, reading_id)
                - row_number() OVER (PARTITION BY farm_id, label, temperature, humidity ORDER BY ts, reading_id) AS run
      FROM (SELECT DISTINCT * FROM {{plot_readings}} WHERE temperature IS NOT NULL AND humidity IS NOT NULL))
GROUP BY farm_id, label, temperature, humidity, run
HAVING count(*) >= 5
