SELECT *, CASE WHEN label IN (SELECT label FROM crop_ranges) THEN list_contains(suitable, label) END AS current_suits
FROM (SELECT s.farm_id, s.label, coalesce(list(g.label ORDER BY g.label) FILTER (g.label IS NOT NULL), []) AS suitable
      FROM {{status_rows}} s
      LEFT JOIN {{finite_guide}} g
        ON (temperature < temp_min OR temperature > temp_max OR humidity < humidity_min OR humidity > humidity_max
            OR ph < ph_min OR ph > ph_max OR rainfall < rainfall_min OR rainfall > rainfall_max) IS NOT TRUE
      WHERE s.farm_id IS NOT NULL AND s.label IS NOT NULL
      GROUP BY s.farm_id, s.label)
