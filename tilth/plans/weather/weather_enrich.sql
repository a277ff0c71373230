SELECT farm_id, region, label, date, coalesce(w.status, 'No Observation') AS status,
       coalesce(w."temp", 0) AS "temp", coalesce(w.humidity, 0) AS humidity,
       coalesce(w.description, 'N/A') AS description
FROM {{daily_rows}} d
LEFT JOIN {{parsed_replies}} w
  ON w.cell_lat = floor(4 * d.lat) AND w.cell_lon = floor(4 * d.lon) AND w.requested_at::DATE = d.date
QUALIFY row_number() OVER (
  PARTITION BY farm_id, region, label, date ORDER BY w.status = 'ok' DESC, w.requested_at DESC, w.reply_id DESC) = 1
