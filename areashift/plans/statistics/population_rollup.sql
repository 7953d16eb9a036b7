-- uses: clean_population
WITH counts AS (
    SELECT desc_distrito, desc_barrio,
           coalesce(espanoleshombres, 0) + coalesce(extranjeroshombres, 0) AS men,
           coalesce(espanolesmujeres, 0) + coalesce(extranjerosmujeres, 0) AS women,
           coalesce(extranjeroshombres, 0) + coalesce(extranjerosmujeres, 0) AS abroad
    FROM clean_population
),
levels AS (
    SELECT 'area' AS level, * FROM counts
    UNION ALL SELECT 'district', * REPLACE (NULL AS desc_barrio) FROM counts
    UNION ALL SELECT 'city', * REPLACE (NULL AS desc_distrito, NULL AS desc_barrio) FROM counts
)
SELECT level, desc_distrito, desc_barrio, sum(men + women)::BIGINT AS population,
       sum(abroad)::BIGINT AS foreigners, 100 * foreigners / nullif(population, 0) AS pct_foreign,
       sum(men) / nullif(sum(women), 0) AS sex_ratio,
       rank() OVER (PARTITION BY level ORDER BY sum(men + women) DESC) AS position
FROM levels
GROUP BY level, desc_distrito, desc_barrio
