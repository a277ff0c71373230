-- The crop guide, in which a bound that is not a finite number sets no limit.
SELECT label, n_min, p_min, k_min,
       CASE WHEN isfinite(COLUMNS('^(temp|humidity|ph|rainfall)_m..$'))
            THEN COLUMNS('^(temp|humidity|ph|rainfall)_m..$') END AS "\0"
FROM crop_ranges
