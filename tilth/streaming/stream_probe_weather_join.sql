WITH probes AS (
  SELECT floor(4 * lat)::BIGINT AS cell_lat, floor(4 * lon)::BIGINT AS cell_lon, date_trunc('hour', ts) AS hour_start,
         count(*) AS readings, avg(temperature) AS probe_temp
  FROM (SELECT DISTINCT * FROM {{clean_readings}} WHERE temperature IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180)
  GROUP BY ALL
), reports AS (
  SELECT cell_lat, cell_lon, date_trunc('hour', requested_at) AS hour_start,
         count(*) AS replies, avg("temp") AS weather_temp
  FROM {{parsed_replies}} WHERE "temp" IS NOT NULL
  GROUP BY ALL
)
SELECT cell_lat, cell_lon, hour_start, readings, replies, probe_temp, weather_temp
FROM probes JOIN reports USING (cell_lat, cell_lon, hour_start)
