WITH loads AS (
  SELECT request_id, reply_id, avg(lat) AS lat, avg(lon) AS lon, avg(avg_temp) AS "temp", avg(avg_humidity) AS humidity,
         CASE WHEN selected_date > requested_at::DATE THEN 'forecast' WHEN count(date) = 0 THEN 'no_data'
              WHEN selected_date = requested_at::DATE THEN 'live' ELSE 'historical' END AS "mode"
  FROM view_requests
  LEFT JOIN {{daily_rows}} ON date = selected_date AND (selected_crop = 'All' OR selected_crop = label)
  GROUP BY request_id, reply_id, selected_date, requested_at
)
SELECT request_id, "mode",
       CASE WHEN "mode" IN ('live', 'historical') THEN l.lat END AS lat,
       CASE WHEN "mode" IN ('live', 'historical') THEN l.lon END AS lon,
       round((CASE "mode" WHEN 'live' THEN coalesce(w."temp", 0)
                          WHEN 'historical' THEN l."temp" END)::DECIMAL(18, 6), 1)::DOUBLE AS "temp",
       round((CASE "mode" WHEN 'live' THEN coalesce(w.humidity, 0)
                          WHEN 'historical' THEN l.humidity END)::DECIMAL(18, 6), 1)::DOUBLE AS humidity,
       CASE "mode" WHEN 'live' THEN coalesce(description, 'N/A')
                   WHEN 'historical' THEN 'Historical Record' END AS conditions
FROM loads l LEFT JOIN {{parsed_replies}} w USING (reply_id)
