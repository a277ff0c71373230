WITH pauses AS (
  SELECT farm_id, received_at,
         received_at > lag(received_at) OVER (PARTITION BY farm_id ORDER BY received_at) + INTERVAL 12 HOUR AS resumes
  FROM farm_readings WHERE farm_id IS NOT NULL
)
SELECT farm_id, min(received_at) AS first_received, max(received_at) AS last_received, count(*) AS readings
FROM (SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY farm_id ORDER BY received_at) AS session_no FROM pauses)
GROUP BY farm_id, session_no
