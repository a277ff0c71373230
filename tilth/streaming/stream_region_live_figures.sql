SELECT region, window_start, count(*) AS readings,
       avg(temperature) AS avg_temp, avg(humidity) AS avg_humidity, max(temperature) AS max_temp
FROM (SELECT *, date_trunc('hour', ts) - to_hours(unnest([0, 1, 2])) AS window_start
      FROM {{clean_readings}} WHERE ts IS NOT NULL)
GROUP BY region, window_start
