-- The usable readings, with finite numbers, a normalised crop and a date.
SELECT * REPLACE (
         trim(lower(label), ' ') AS label,
         CASE WHEN isfinite(temperature) THEN temperature END AS temperature,
         CASE WHEN isfinite(humidity) THEN humidity END AS humidity,
         CASE WHEN isfinite(rainfall) THEN rainfall END AS rainfall,
         CASE WHEN isfinite(lat) THEN lat END AS lat,
         CASE WHEN isfinite(lon) THEN lon END AS lon),
       ts::DATE AS date
FROM farm_readings
WHERE n IS NOT NULL AND p IS NOT NULL AND k IS NOT NULL AND isfinite(ph) AND ph BETWEEN 0 AND 14
