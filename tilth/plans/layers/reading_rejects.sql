SELECT * FROM (
  SELECT reading_id, farm_id, label, ts,
         CASE WHEN ph IS NULL OR isnan(ph) THEN 'missing_ph'
              WHEN n IS NULL THEN 'missing_n' WHEN p IS NULL THEN 'missing_p' WHEN k IS NULL THEN 'missing_k'
              WHEN ph < 0 OR ph > 14 THEN 'ph_out_of_range' END AS reason
  FROM farm_readings)
WHERE reason IS NOT NULL
