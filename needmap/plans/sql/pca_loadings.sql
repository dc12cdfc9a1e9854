SELECT indicator, loading, fit_mean, variance_explained, count(*) AS n_fit,
       (SELECT count(*) FROM area_indicators) - count(*) AS n_excluded
FROM fitted_components
JOIN centred_inputs USING (fit, indicator)
WHERE fit = 'pca'
GROUP BY indicator, loading, fit_mean, variance_explained
