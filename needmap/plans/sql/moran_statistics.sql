-- Global Moran's I under each definition of neighbours.
SELECT variant, count(*) AS n_areas, count(*) FILTER (is_island) AS n_islands,
       n_areas / (n_areas - n_islands) * sum(deviation * spatial_lag) / sum(deviation * deviation) AS moran_i
FROM spatial_lags
GROUP BY variant
