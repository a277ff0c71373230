SELECT "week", ['region_crop', 'region', 'crop', 'total'][grouping(region, label) + 1] AS "level", region, label,
       count(*) AS readings, count(DISTINCT farm_id) AS farms,
       avg(temperature) AS avg_temp, avg(ph) AS avg_ph, avg(rainfall) AS avg_rainfall
FROM (SELECT *, date_trunc('week', date)::DATE AS "week" FROM {{clean_readings}} WHERE ts IS NOT NULL)
GROUP BY "week", CUBE (region, label)
