SELECT farm_id, label, reading_id, ts, n, p, k, temperature, humidity, ph, rainfall, region, lat, lon
FROM {{status_rows}}
