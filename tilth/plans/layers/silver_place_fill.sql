WITH matched AS (
  SELECT r.*, f.region AS listed_region, f.lat AS listed_lat, f.lon AS listed_lon,
         CASE WHEN abs(r.lat) <= 90 AND abs(r.lon) <= 180 AND (r.lat <> 0 OR r.lon <> 0) THEN 'reading'
              WHEN abs(f.lat) <= 90 AND abs(f.lon) <= 180 AND (f.lat <> 0 OR f.lon <> 0) THEN 'registry'
              ELSE 'none' END AS source
  FROM (SELECT DISTINCT * FROM {{clean_readings}}) r LEFT JOIN farms f ON r.farm_id = f.farm_id
)
SELECT reading_id, farm_id, label, coalesce(nullif(region, ''), nullif(listed_region, '')) AS region,
       CASE source WHEN 'reading' THEN lat WHEN 'registry' THEN listed_lat END AS lat,
       CASE source WHEN 'reading' THEN lon WHEN 'registry' THEN listed_lon END AS lon, source
FROM matched
