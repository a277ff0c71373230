SELECT farm_id,
       first(lat ORDER BY ts DESC NULLS LAST, reading_id DESC) AS lat,
       first(lon ORDER BY ts DESC NULLS LAST, reading_id DESC) AS lon,
       max_lat, max_lon, count(DISTINCT [lat, lon]) AS positions, bool_or(at_maxima) AS maxima_reported
FROM (SELECT *, max(lat) OVER farm AS max_lat, max(lon) OVER farm AS max_lon,
             lat = max_lat AND lon = max_lon AS at_maxima
      FROM {{clean_readings}}
      WHERE farm_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
      WINDOW farm AS (PARTITION BY farm_id))
GROUP BY farm_id, max_lat, max_lon
