WITH of_days AS (
  SELECT date, crop, count(*) AS daily_rows, avg(avg_temp) AS "temp", avg(avg_humidity) AS humidity,
         avg(lat) AS lat, avg(lon) AS lon
  FROM (SELECT *, unnest(['All', label]) AS crop FROM {{daily_rows}}) GROUP BY date, crop
), of_readings AS (
  SELECT date, crop, avg(temperature) AS weighted_temp, avg(humidity) AS weighted_humidity
  FROM (SELECT *, unnest(['All', label]) AS crop FROM {{clean_readings}}) GROUP BY date, crop
)
SELECT date, crop, daily_rows, "temp", humidity, weighted_temp, weighted_humidity, lat, lon
FROM of_days JOIN of_readings USING (date, crop)
