SELECT region, label, nutrient,
       (row_number() OVER (PARTITION BY region, label, nutrient ORDER BY needed - "level" DESC, farm_id))::INT AS place,
       farm_id, "level", needed - "level" AS shortfall
FROM (SELECT region, label, farm_id, unnest(['n', 'p', 'k']) AS nutrient, unnest([n, p, k]) AS "level",
             unnest([n_min, p_min, k_min])::BIGINT AS needed
      FROM {{status_rows}} JOIN crop_ranges USING (label))
WHERE farm_id IS NOT NULL AND "level" < needed
QUALIFY place <= 10
