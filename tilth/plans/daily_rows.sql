-- One row per farm, region, crop and day.
SELECT farm_id, region, label, date, count(*) AS readings,
       avg(temperature) AS avg_temp, avg(humidity) AS avg_humidity, avg(ph) AS avg_ph,
       avg(n) AS avg_n, avg(p) AS avg_p, avg(k) AS avg_k, max(lat) AS lat, max(lon) AS lon
FROM {{clean_readings}}
GROUP BY ALL
