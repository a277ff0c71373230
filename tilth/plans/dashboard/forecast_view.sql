SELECT date, crop, count(*) AS plots, avg("temp") AS "temp", avg(humidity) AS humidity
FROM (SELECT *, unnest(['All', label]) AS crop FROM {{forecast_rows}})
GROUP BY date, crop
