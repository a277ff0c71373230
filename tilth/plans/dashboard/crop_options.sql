SELECT 0 AS "position", 'All' AS crop
UNION ALL
SELECT (row_number() OVER (ORDER BY label))::INT, label
FROM (SELECT DISTINCT label FROM {{clean_readings}} WHERE label IS NOT NULL)
