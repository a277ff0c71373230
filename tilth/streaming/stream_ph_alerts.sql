WITH current_readings AS (
  SELECT * FROM (SELECT DISTINCT * FROM {{plot_readings}})
  QUALIFY ts = max(ts) OVER (PARTITION BY farm_id, label ORDER BY received_at, reading_id)
), states AS (
  SELECT *, CASE WHEN ph < ph_min THEN 'low' WHEN ph > ph_max THEN 'high' ELSE 'ok' END AS new_state
  FROM current_readings LEFT JOIN {{finite_guide}} USING (label)
)
SELECT reading_id, farm_id, label, ts, ph,
       lag(new_state, 1, 'ok') OVER (PARTITION BY farm_id, label ORDER BY received_at, reading_id) AS old_state,
       new_state
FROM states
QUALIFY old_state <> new_state
