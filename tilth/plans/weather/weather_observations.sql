SELECT cell_lat, cell_lon, requested_at::DATE AS obs_date, count(*) OVER cell_day AS replies,
       reply_id, status, "temp", humidity, description
FROM {{parsed_replies}}
WHERE cell_lat IS NOT NULL
WINDOW cell_day AS (PARTITION BY cell_lat, cell_lon, requested_at::DATE)
QUALIFY row_number() OVER (cell_day ORDER BY status = 'ok' DESC, requested_at DESC, reply_id DESC) = 1
