SELECT date, count(*) AS readings,
       count(*) FILTER (delay < 0) AS clock_ahead,
       count(*) FILTER (received_at::DATE > date) AS after_midnight,
       count(*) FILTER (delay > 604800) AS over_week,
       list_sort(list(delay))[(count(*) + 1) // 2] AS median_delay,
       list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99_delay,
       max(delay) AS max_delay
FROM (SELECT DISTINCT reading_id, received_at, ts::DATE AS date, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay
      FROM farm_readings)
GROUP BY date
