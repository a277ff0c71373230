SELECT farm_id, label, date + 1 AS gap_start, next_date - 1 AS gap_end, (next_date - date - 1)::INT AS missing_days
FROM (SELECT *, lead(date) OVER (PARTITION BY farm_id, label ORDER BY date) AS next_date FROM {{plot_readings}})
WHERE next_date - date > 1
