WITH matches AS (
  SELECT r.farm_id, r.temperature, w."temp" AS reported
  FROM {{clean_readings}} r
  LEFT JOIN (SELECT * FROM {{parsed_replies}} WHERE "temp" IS NOT NULL) w
    ON w.cell_lat = floor(4 * r.lat) AND w.cell_lon = floor(4 * r.lon)
   AND w.requested_at BETWEEN r.ts - INTERVAL 3 HOUR AND r.ts
  WHERE r.farm_id IS NOT NULL AND r.ts IS NOT NULL AND r.temperature IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.reading_id ORDER BY w.requested_at DESC, w.reply_id DESC) = 1
)
SELECT farm_id, count(*) AS readings, count(reported) AS "matched",
       avg(temperature) FILTER (reported IS NOT NULL) AS probe_temp, avg(reported) AS weather_temp,
       avg(abs(temperature - reported)) AS mean_abs_gap
FROM matches GROUP BY farm_id
