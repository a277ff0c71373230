SELECT farm_id, region, label, date,
       CASE WHEN bool_or(stays) THEN 'updated' ELSE 'deleted' END AS change,
       count(*) AS old_readings, count(*) FILTER (stays) AS new_readings,
       avg(temperature) FILTER (stays) AS avg_temp, avg(ph) FILTER (stays) AS avg_ph,
       max(lat) FILTER (stays) AS lat, max(lon) FILTER (stays) AS lon
FROM (SELECT *, reading_id NOT IN (SELECT reading_id FROM {{final_fixes}} WHERE fix_kind = 'delete') AS stays
      FROM {{clean_readings}})
GROUP BY farm_id, region, label, date
HAVING NOT bool_and(stays)
