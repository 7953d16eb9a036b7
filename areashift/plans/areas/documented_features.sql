-- uses: listed_areas, momentum_features, demographic_features, station_distances
WITH figures AS (
    SELECT area_id, area_name, population, surface_m2, pct_foreign / 100 AS f,
           if(population > 0, 1000 * count_end / population, NULL) AS per_head
    FROM listed_areas JOIN momentum_features USING (area_id) JOIN demographic_features USING (area_id)
),
nearby AS (
    SELECT barrio_nombre AS area_name, count(*) AS stations
    FROM (SELECT barrio_nombre, min(seq) AS seq FROM area_coordinates GROUP BY ALL)
    JOIN station_distances USING (seq)
    WHERE km <= 0.5
    GROUP BY ALL
)
SELECT area_id, per_head AS venues_per_1000,
       if(per_head IS NULL, NULL, least(per_head, quantile_cont(per_head, 0.99) OVER ())) AS venues_per_1000_capped,
       CASE WHEN population <= 0 THEN NULL
            WHEN f > 0 AND f < 1 THEN -f * ln(f) - (1 - f) * ln(1 - f) ELSE 0 END AS shannon,
       if(surface_m2 > 0, population / (surface_m2 / 1000000), NULL) AS people_per_km2,
       coalesce(stations, 0) AS stations_500m
FROM figures LEFT JOIN nearby USING (area_name)
