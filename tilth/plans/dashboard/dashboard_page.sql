WITH selected AS (FROM {{daily_rows}} WHERE date = '2025-07-12' AND label = 'rice')
SELECT farm_id, region, label, avg_n, avg_p, avg_k, avg_ph, lat, lon, if(date IS NULL, 'no_data', 'historical') AS "mode",
       avg(lat) OVER () AS centre_lat, avg(lon) OVER () AS centre_lon,
       round((avg(avg_temp) OVER ())::DECIMAL(18, 6), 1)::DOUBLE AS "temp",
       round((avg(avg_humidity) OVER ())::DECIMAL(18, 6), 1)::DOUBLE AS humidity
FROM (SELECT 1) LEFT JOIN selected ON true
