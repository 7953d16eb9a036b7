-- uses: demographic_features
WITH own AS (
    SELECT area_id, floor(area_id / 10)::BIGINT AS district_id, population > 0 AS inhabited,
           if(inhabited, COLUMNS('^(population|mean_age|pct_foreign|pct_under_30)$'), NULL)::DOUBLE AS 'own_\1'
    FROM demographic_features
)
SELECT area_id, district_id,
       coalesce(own_population, avg(own_population) OVER district, avg(own_population) OVER ()) AS population,
       coalesce(own_mean_age, avg(own_mean_age) OVER district, avg(own_mean_age) OVER ()) AS mean_age,
       coalesce(own_pct_foreign, avg(own_pct_foreign) OVER district, avg(own_pct_foreign) OVER ()) AS pct_foreign,
       coalesce(own_pct_under_30, avg(own_pct_under_30) OVER district, avg(own_pct_under_30) OVER ())
           AS pct_under_30,
       CASE WHEN inhabited THEN 'own' WHEN bool_or(inhabited) OVER district THEN 'district' ELSE 'city' END
           AS source
FROM own
WINDOW district AS (PARTITION BY district_id)
