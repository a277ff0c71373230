WITH cells AS (
  SELECT * FROM (SELECT COLUMNS(* EXCLUDE (label, farm_id, region, ts, received_at))::DOUBLE FROM farm_readings)
    UNPIVOT INCLUDE NULLS (number_value FOR column_name IN (COLUMNS(*)))
  UNION ALL BY NAME
  SELECT * FROM (SELECT label, farm_id, region FROM farm_readings)
    UNPIVOT INCLUDE NULLS (text_value FOR column_name IN (COLUMNS(*)))
  UNION ALL BY NAME
  SELECT * FROM (SELECT ts, received_at FROM farm_readings)
    UNPIVOT INCLUDE NULLS (time_value FOR column_name IN (COLUMNS(*)))
)
SELECT c.column_name, count(v.column_name) AS row_count,
       count(v.column_name) - count(number_value) - count(text_value) - count(time_value) AS null_count,
       count(*) FILTER (isnan(number_value)) AS nan_count,
       min(number_value) FILTER (isfinite(number_value)) AS min_number,
       max(number_value) FILTER (isfinite(number_value)) AS max_number,
       min(text_value) AS min_text, max(text_value) AS max_text,
       min(time_value) AS min_time, max(time_value) AS max_time
FROM (DESCRIBE farm_readings) c LEFT JOIN cells v ON c.column_name = v.column_name
GROUP BY c.column_name
