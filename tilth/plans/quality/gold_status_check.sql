WITH status AS {{status_rows}}
SELECT 'total' AS section, NULL::VARCHAR AS label, NULL::VARCHAR AS region, NULL::DOUBLE AS lat, NULL::DOUBLE AS lon,
       count(*) AS row_count
FROM status
UNION ALL SELECT 'label_region', label, region, NULL, NULL, count(*) FROM status GROUP BY label, region
UNION ALL SELECT 'position', NULL, NULL, lat, lon, count(*) FROM status GROUP BY lat, lon
