WITH starts AS (
  SELECT *, CASE WHEN lag(hour_start) OVER (ORDER BY hour_start) = hour_start - INTERVAL 1 HOUR
                 THEN NULL ELSE hour_start END AS began
  FROM {{hourly_health}} WHERE outage
)
SELECT first_hour, max(hour_start) AS last_hour, count(*) AS "hours", sum(calls)::BIGINT AS calls,
       sum(ok)::BIGINT AS ok, sum(api_error)::BIGINT AS api_error, sum(key_missing)::BIGINT AS key_missing,
       sum(connection_error)::BIGINT AS connection_error
FROM (SELECT *, max(began) OVER (ORDER BY hour_start) AS first_hour FROM starts)
GROUP BY first_hour
