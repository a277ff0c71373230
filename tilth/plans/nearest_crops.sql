-- Each label that the guide does not list, with the nearest crop that it does.
-- DuckDB counts edits in bytes, so each distinct character of a pair is first replaced with one ASCII character.
WITH unlisted AS (
  SELECT trim(lower(label), ' ') AS label, count(*) AS row_count
  FROM farm_readings
  WHERE label IS NOT NULL AND trim(lower(label), ' ') NOT IN (SELECT label FROM crop_ranges)
  GROUP BY 1
), pairs AS (
  SELECT u.label, g.label AS crop,
         array_to_string(list_distinct(regexp_extract_all(u.label || g.label, '(?s).')), '') AS alphabet,
         array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS plain
  FROM unlisted u JOIN crop_ranges g ON abs(length(u.label) - length(g.label)) <= 2
), distances AS (
  SELECT label, crop, levenshtein(translate(label, alphabet, plain), translate(crop, alphabet, plain))::INT AS distance
  FROM pairs
)
SELECT u.label, row_count, crop, distance
FROM unlisted u LEFT JOIN distances d ON u.label = d.label AND distance <= 2
QUALIFY row_number() OVER (PARTITION BY u.label ORDER BY distance, crop) = 1
