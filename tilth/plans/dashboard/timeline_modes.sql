WITH daily AS {{daily_rows}}, selections AS (
  SELECT DATE '2025-07-15' + unnest(range(-10, 11))::INT AS date, crop
  FROM (SELECT 'All' AS crop UNION SELECT label FROM daily WHERE label IS NOT NULL)
)
SELECT s.date, crop, count(d.date) AS daily_rows,
       CASE WHEN s.date > DATE '2025-07-15' THEN 'forecast' WHEN count(d.date) = 0 THEN 'no_data'
            WHEN s.date = DATE '2025-07-15' THEN 'live' ELSE 'historical' END AS "mode"
FROM selections s LEFT JOIN daily d ON s.date = d.date AND (crop = 'All' OR crop = d.label)
GROUP BY s.date, crop
