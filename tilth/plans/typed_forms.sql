-- The forms with their text converted.
SELECT form_id, farm_id, region, date_text, lat_text, lon_text,
       CASE WHEN regexp_full_match(date_text, '(?s)\d{4}-\d\d-\d\d([ T].*)?') AND date_text >= '0001'
            THEN TRY_CAST(date_text[1:10] AS DATE) END AS form_date,
       CASE WHEN regexp_full_match(lat_text, '[+-]?\d+(\.\d+)?') THEN lat_text::DOUBLE END AS lat,
       CASE WHEN regexp_full_match(lon_text, '[+-]?\d+(\.\d+)?') THEN lon_text::DOUBLE END AS lon
FROM (SELECT form_id, farm_id, region,
             trim(form_date, ' ') AS date_text, trim(lat, ' ') AS lat_text, trim(lon, ' ') AS lon_text
      FROM farm_forms)
