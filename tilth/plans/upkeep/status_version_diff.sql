WITH earlier AS (
  SELECT * FROM {{clean_readings}} WHERE received_at < TIMESTAMP '2025-07-10'
  QUALIFY row_number() OVER (PARTITION BY farm_id, label ORDER BY ts DESC NULLS LAST, reading_id DESC) = 1
)
SELECT n.farm_id, n.label, CASE WHEN o.reading_id IS NULL THEN 'added' ELSE 'changed' END AS change,
       o.reading_id AS old_reading_id, n.reading_id AS new_reading_id, o.ph AS old_ph, n.ph AS new_ph,
       o.temperature AS old_temperature, n.temperature AS new_temperature
FROM {{status_rows}} n
LEFT JOIN earlier o ON n.farm_id IS NOT DISTINCT FROM o.farm_id AND n.label IS NOT DISTINCT FROM o.label
WHERE n.reading_id IS DISTINCT FROM o.reading_id
