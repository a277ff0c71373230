SELECT farm_id, region, label, date, [lon, lat] AS "position",
       CASE label WHEN 'rice' THEN [255, 99, 71] WHEN 'maize' THEN [255, 215, 0] WHEN 'chickpea' THEN [50, 205, 50]
                  ELSE [200, 200, 200] END AS color,
       'Crop: ' || coalesce(label, 'N/A') || chr(10) || 'Farm: ' || coalesce(farm_id, 'N/A') AS tooltip
FROM {{daily_rows}}
WHERE date IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
