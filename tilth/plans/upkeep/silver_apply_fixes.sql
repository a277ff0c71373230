SELECT * FROM (
  SELECT r.reading_id, r.farm_id, trim(lower(r.label), ' ') AS label, r.ts,
         coalesce(f.n, r.n) AS n, coalesce(f.p, r.p) AS p, coalesce(f.k, r.k) AS k,
         CASE WHEN isfinite(f.ph) THEN f.ph ELSE r.ph END AS ph, f.fix_id
  FROM (SELECT DISTINCT * FROM farm_readings) r LEFT JOIN {{final_fixes}} f ON r.reading_id = f.reading_id
  WHERE f.fix_kind IS DISTINCT FROM 'delete')
WHERE n IS NOT NULL AND p IS NOT NULL AND k IS NOT NULL AND ph BETWEEN 0 AND 14
