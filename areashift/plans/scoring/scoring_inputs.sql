-- The supplied model's six features for every usable area, with gaps filled.
-- uses: trimmed_gold
SELECT area_id, area_name, label, count_end::DOUBLE AS count_end, annual_growth, pct_under_30,
       coalesce(income_mean, median(income_mean) OVER (), 0) AS income_mean,
       coalesce(income_change, median(income_change) OVER (), 0) AS income_change,
       coalesce(centrality, median(centrality) OVER (), 0) AS centrality
FROM trimmed_gold
