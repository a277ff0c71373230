SELECT first(reading_id ORDER BY received_at, reading_id) AS reading_id, farm_id, label, ts,
       min(received_at) AS received_at, count(*) AS copies, count(DISTINCT reading_id) AS ids
FROM farm_readings
GROUP BY n, p, k, temperature, humidity, ph, rainfall, label, multiplier_id, farm_id, ts, region, lat, lon
