-- The model's features in long form, with their place in the feature list; gaps are still null.
-- uses: enrich_gold
SELECT area_id, label, annual_growth, unnest(range(1, 27))::INT AS position,
       unnest(['count_start', 'count_end', 'annual_growth', 'acceleration', 'slope', 'volatility',
               'category_count', 'venues_per_1000', 'population', 'mean_age', 'pct_foreign', 'pct_under_18',
               'diversity', 'pct_under_30', 'income_mean', 'income_median', 'income_change', 'inequality',
               'pct_low_income', 'centrality', 'proximity', 'price_m2', 'station_km', 'walk_minutes',
               'access_band', 'trend_score']) AS feature,
       unnest([count_start, count_end, annual_growth, acceleration, slope, volatility,
               category_count, venues_per_1000, population, mean_age, pct_foreign, pct_under_18,
               diversity, pct_under_30, income_mean, income_median, income_change, inequality,
               pct_low_income, centrality, proximity, price_m2, station_km, walk_minutes,
               access_band, trend_score]) AS value
FROM enrich_gold
