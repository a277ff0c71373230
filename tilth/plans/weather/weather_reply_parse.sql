SELECT reply_id, status, "temp", humidity, CASE WHEN status = 'ok' THEN description ELSE status END AS description
FROM {{parsed_replies}}
