SELECT request_id, label, count(reading_id) OVER known AS known_readings, reading_id, ts, temperature, ph
FROM (SELECT DISTINCT * FROM advice_requests) a
LEFT JOIN (SELECT DISTINCT * FROM {{plot_readings}}) r
  ON a.farm_id = r.farm_id AND ts <= requested_at AND received_at <= requested_at
WINDOW known AS (PARTITION BY request_id, label)
QUALIFY row_number() OVER (known ORDER BY ts DESC, reading_id DESC) = 1
