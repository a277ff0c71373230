SELECT selected_date, selected_crop, farm_id, region, label, avg_n, avg_p, avg_k, avg_ph
FROM (SELECT DISTINCT selected_date, selected_crop FROM view_requests)
JOIN {{daily_rows}} ON date = selected_date AND (selected_crop = 'All' OR selected_crop = label)
