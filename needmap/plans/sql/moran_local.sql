SELECT * EXCLUDE (variant, is_island) FROM spatial_lags WHERE variant = 'knn6'
