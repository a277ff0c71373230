SELECT form_id, farm_id, form_date, lat, lon,
       concat_ws(',', CASE WHEN date_text <> '' AND form_date IS NULL THEN 'form_date' END,
                      CASE WHEN lat_text <> '' AND lat IS NULL THEN 'lat' END,
                      CASE WHEN lon_text <> '' AND lon IS NULL THEN 'lon' END) AS bad_columns
FROM {{typed_forms}}
