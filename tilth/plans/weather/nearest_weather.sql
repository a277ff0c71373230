WITH pairs AS (
  SELECT f.farm_id, w.reply_id, w.requested_at, w."temp",
         2 * 6371 * asin(sqrt(least(1, sin(radians(w.lat - f.lat) / 2) ** 2
           + cos(radians(f.lat)) * cos(radians(w.lat)) * sin(radians(w.lon - f.lon) / 2) ** 2))) AS distance_km
  FROM (SELECT * FROM farms WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)) f
  JOIN (SELECT * FROM {{parsed_replies}} WHERE cell_lat IS NOT NULL AND (lat <> 0 OR lon <> 0)) w
    ON w.lat BETWEEN f.lat - 0.25 AND f.lat + 0.25
  WHERE w."temp" IS NOT NULL AND w.requested_at::DATE = DATE '2025-07-15'
)
SELECT f.farm_id, reply_id, distance_km, "temp"
FROM farms f LEFT JOIN pairs p ON f.farm_id = p.farm_id AND distance_km <= 25
QUALIFY row_number() OVER (PARTITION BY f.farm_id ORDER BY round(distance_km, 6), requested_at DESC, reply_id DESC) = 1
