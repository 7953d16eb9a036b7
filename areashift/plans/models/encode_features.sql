-- uses: build_gold
WITH ranked AS (
    SELECT *,
           if(income_mean IS NULL, NULL,
              1 + 5 * (rank() OVER (ORDER BY round(income_mean, 9) NULLS LAST) - 1) // count(income_mean) OVER ()
           )::INT AS income_quintile
    FROM build_gold
)
SELECT area_id, ln(1 + count_end) AS log_count_end, ln(1 + category_count) AS log_category_count,
       ln(1 + if(population >= 0, population, NULL)) AS log_population,
       ln(1 + if(density_proxy >= 0, density_proxy, NULL)) AS log_density_proxy,
       ln(1 + if(income_mean >= 0, income_mean, NULL)) AS log_income_mean,
       income_quintile,
       [if(income_quintile = level, 1, 0) FOR level IN [1, 2, 3, 4, 5]] AS income_onehot,
       [if(zone = level, 1, 0) FOR level IN ['Norte-Este', 'Norte-Oeste', 'Sur-Este', 'Sur-Oeste', 'Unknown']]
           AS zone_onehot
FROM ranked
