WITH sides AS (
  SELECT farm_id, label, date, ph, CASE WHEN ph < ph_min THEN 'low' WHEN ph > ph_max THEN 'high' END AS side
  FROM (SELECT farm_id, label, date, round(avg(ph), 6) AS ph FROM {{plot_readings}} GROUP BY ALL)
  JOIN {{finite_guide}} USING (label)
), starts AS (
  SELECT *, CASE WHEN lag(side) OVER plot = side AND lag(date) OVER plot = date - 1 THEN NULL ELSE date END AS began
  FROM sides WINDOW plot AS (PARTITION BY farm_id, label ORDER BY date)
)
SELECT farm_id, label, first_date, max(date) AS last_date, count(*)::INT AS "days", side,
       if(side = 'low', min(ph), max(ph)) AS worst_ph
FROM (SELECT *, max(began) OVER (PARTITION BY farm_id, label ORDER BY date) AS first_date FROM starts)
WHERE side IS NOT NULL
GROUP BY farm_id, label, first_date, side
HAVING count(*) >= 3
