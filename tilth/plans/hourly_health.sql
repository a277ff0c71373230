-- Each hour's weather calls by outcome.
SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS calls,
       count(*) FILTER (status = 'ok') AS ok,
       count(*) FILTER (status = 'API Error') AS api_error,
       count(*) FILTER (status = 'Key Missing') AS key_missing,
       count(*) FILTER (status = 'Connection Error') AS connection_error,
       count(*) FILTER (status <> 'ok') > count(*) / 2 AS outage
FROM {{parsed_replies}}
GROUP BY hour_start
