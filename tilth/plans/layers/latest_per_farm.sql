SELECT farm_id, reading_id, label, ts, region, n, p, k, temperature, humidity, ph, rainfall
FROM {{clean_readings}}
QUALIFY row_number() OVER (PARTITION BY farm_id ORDER BY ts DESC NULLS LAST, reading_id DESC) = 1
