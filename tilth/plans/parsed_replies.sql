-- Each weather reply once, with its status, its values and its map cell.
SELECT reply_id, requested_at, lat, lon, body,
       CASE WHEN abs(lat) <= 90 AND abs(lon) <= 180 THEN floor(4 * lat)::BIGINT END AS cell_lat,
       CASE WHEN abs(lat) <= 90 AND abs(lon) <= 180 THEN floor(4 * lon)::BIGINT END AS cell_lon,
       CASE WHEN json_type(doc) = 'OBJECT' THEN 'ok'
            WHEN http_status <> 200 THEN 'API Error'
            WHEN http_status IS NULL AND NOT has_key THEN 'Key Missing'
            ELSE 'Connection Error' END AS status,
       CASE WHEN json_type(doc, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN json_extract_string(doc, '$.main.temp')::DOUBLE END AS "temp",
       CASE WHEN json_type(doc, '$.main.humidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN json_extract_string(doc, '$.main.humidity')::DOUBLE END AS humidity,
       CASE WHEN json_type(doc, '$.weather[0].description') = 'VARCHAR'
            THEN json_extract_string(doc, '$.weather[0].description') END AS description
FROM (SELECT DISTINCT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS doc FROM weather_replies)
