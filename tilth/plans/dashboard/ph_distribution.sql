SELECT date, crop, bin, count(*) AS daily_rows, count(*) / sum(count(*)) OVER (PARTITION BY date, crop) AS "share"
FROM (SELECT date, unnest(['All', label]) AS crop, least(floor(2 * round(avg_ph, 6)), 27)::INT AS bin
      FROM {{daily_rows}})
WHERE date IS NOT NULL AND crop IS NOT NULL
GROUP BY date, crop, bin
