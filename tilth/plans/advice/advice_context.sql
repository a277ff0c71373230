SELECT request_id, label, concat_ws(chr(10),
  'CONTEXT FOR AI AGRONOMIST:',
  'Farm ID: ' || farm_id,
  'Crop: ' || label,
  'Region: ' || coalesce(region, 'N/A'),
  'HISTORICAL AVERAGES (Last 20 Days):',
  '- Temp: ' || coalesce(round(avg_temp::DECIMAL(18, 6), 1)::VARCHAR, 'N/A') || '°C',
  '- Soil pH: ' || round(avg_ph::DECIMAL(18, 6), 1)::VARCHAR,
  'LIVE DATA:',
  '- Current Temp: ' || if("temp" IS NULL, 'N/A', regexp_extract(body, '"temp"\s*:\s*([^\s,}]+)', 1)) || '°C',
  '- Conditions: ' || coalesce(description, 'N/A'),
  '- Humidity: ' || if(humidity IS NULL, 'N/A', regexp_extract(body, '"humidity"\s*:\s*([^\s,}]+)', 1)) || '%'
) AS context
FROM (SELECT DISTINCT request_id, farm_id, reply_id FROM advice_requests)
JOIN {{recent_history}} USING (farm_id)
LEFT JOIN {{parsed_replies}} USING (reply_id)
