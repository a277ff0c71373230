WITH first_ids AS (
  SELECT first(reading_id ORDER BY received_at, reading_id) AS reading_id
  FROM farm_readings
  GROUP BY n, p, k, temperature, humidity, ph, rainfall, label, multiplier_id, farm_id, ts, region, lat, lon
), matched AS (
  SELECT r.*, t.crop, nullif(f.region, '') AS listed_region, f.lat AS listed_lat, f.lon AS listed_lon,
         CASE WHEN abs(r.lat) <= 90 AND abs(r.lon) <= 180 AND (r.lat <> 0 OR r.lon <> 0) THEN 'reading'
              WHEN abs(f.lat) <= 90 AND abs(f.lon) <= 180 AND (f.lat <> 0 OR f.lon <> 0) THEN 'registry' END AS source
  FROM (SELECT DISTINCT * FROM {{clean_readings}} WHERE reading_id IN (SELECT reading_id FROM first_ids)) r
  LEFT JOIN {{nearest_crops}} t ON r.label = t.label
  LEFT JOIN farms f ON r.farm_id = f.farm_id
  WHERE least(n, p, k) >= 0 AND greatest(n, p, k) <= 900
)
SELECT reading_id, farm_id, coalesce(crop, label) AS label, ts, n, p, k,
       CASE WHEN m.temperature BETWEEN -30 AND 60 THEN m.temperature END AS temperature,
       CASE WHEN m.humidity BETWEEN 1 AND 100 THEN m.humidity END AS humidity, ph,
       CASE WHEN m.rainfall BETWEEN 0 AND 900 THEN m.rainfall END AS rainfall,
       coalesce(nullif(m.region, ''), listed_region) AS region,
       CASE source WHEN 'reading' THEN m.lat WHEN 'registry' THEN listed_lat END AS lat,
       CASE source WHEN 'reading' THEN m.lon WHEN 'registry' THEN listed_lon END AS lon, date,
       concat_ws(',',
         CASE WHEN crop IS NOT NULL THEN 'label' END,
         CASE WHEN m.temperature NOT BETWEEN -30 AND 60 OR m.humidity NOT BETWEEN 1 AND 100
                OR m.rainfall NOT BETWEEN 0 AND 900 THEN 'measure' END,
         CASE WHEN nullif(m.region, '') IS NULL AND listed_region IS NOT NULL THEN 'region' END,
         CASE WHEN source = 'registry' THEN 'position' END) AS repairs
FROM matched m
