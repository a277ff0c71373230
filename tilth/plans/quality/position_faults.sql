WITH measured AS (
  SELECT r.farm_id, r.lat, r.lon,
         [2 * 6371 * asin(sqrt(least(1, sin(radians(place[1] - f.lat) / 2) ** 2
            + cos(radians(f.lat)) * cos(radians(place[1])) * sin(radians(place[2] - f.lon) / 2) ** 2)))
          FOR place IN [[r.lat, r.lon], [r.lon, r.lat]] IF isfinite(r.lat) AND isfinite(r.lon)] AS km
  FROM (SELECT * FROM farm_readings WHERE farm_id IS NOT NULL) r
  LEFT JOIN (SELECT * FROM farms WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)) f USING (farm_id)
), judged AS (
  SELECT farm_id,
         CASE WHEN len(km) = 0 THEN 'missing'
              WHEN lat = 0 AND lon = 0 THEN 'no_fix'
              WHEN km[1] > 5 AND km[2] <= 5 AND abs(lon) <= 90 AND abs(lat) <= 180 THEN 'swapped'
              WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'off_globe'
              WHEN km[1] > 5 THEN 'astray' END AS fault
  FROM measured
)
SELECT farm_id, count(*) AS readings,
       count(*) FILTER (fault = 'missing') AS missing, count(*) FILTER (fault = 'no_fix') AS no_fix,
       count(*) FILTER (fault = 'swapped') AS swapped, count(*) FILTER (fault = 'off_globe') AS off_globe,
       count(*) FILTER (fault = 'astray') AS astray
FROM judged
GROUP BY farm_id
