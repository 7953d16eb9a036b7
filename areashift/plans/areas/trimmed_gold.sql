-- Gold without degenerate areas and collinear columns.
-- uses: build_gold
SELECT * EXCLUDE (cumulative_pct, density_proxy, trailing_mean, population_growth)
FROM build_gold
WHERE population != 0 AND mean_age != 0 AND zone != 'Unknown'
