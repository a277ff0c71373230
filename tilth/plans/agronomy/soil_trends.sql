SELECT farm_id, label, "days", first_date, last_date,
       if(abs(COLUMNS('.*_slope')) < 1e-9, 0, COLUMNS('.*_slope')) AS "\0"
FROM (SELECT farm_id, label, count(*)::INT AS "days", min(date) AS first_date, max(date) AS last_date,
             regr_slope(n, x) AS n_slope, regr_slope(p, x) AS p_slope, regr_slope(k, x) AS k_slope,
             regr_slope(ph, x) AS ph_slope
      FROM (SELECT farm_id, label, date, date - DATE '2025-01-01' AS x,
                   avg(n) AS n, avg(p) AS p, avg(k) AS k, avg(ph) AS ph
            FROM {{plot_readings}} GROUP BY farm_id, label, date)
      GROUP BY farm_id, label)
WHERE "days" >= 5
