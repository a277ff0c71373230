WITH heard AS (
  SELECT farm_id, max(ts) AS last_ts, (DATE '2025-07-15' - max(date))::INT AS silent_days
  FROM {{clean_readings}} WHERE farm_id IS NOT NULL AND date <= DATE '2025-07-15' GROUP BY farm_id
)
SELECT coalesce(f.farm_id, h.farm_id) AS farm_id, f.farm_id IS NOT NULL AS listed, last_ts, silent_days,
       CASE WHEN last_ts IS NULL THEN 'never' WHEN silent_days > 2 THEN 'stale' ELSE 'fresh' END AS state
FROM farms f FULL JOIN heard h ON f.farm_id = h.farm_id
