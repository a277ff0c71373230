SELECT * FROM {{nearest_crops}}
