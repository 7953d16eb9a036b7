-- uses: listed_areas, trimmed_gold, nearest_station
WITH first_points AS (
    SELECT * FROM area_coordinates JOIN nearest_station USING (seq, barrio_nombre)
    QUALIFY row_number() OVER (PARTITION BY barrio_nombre ORDER BY seq) = 1
),
first_prices AS (SELECT * FROM registry_prices QUALIFY row_number() OVER (PARTITION BY distrito ORDER BY seq) = 1),
gappy AS (
    SELECT g.*, nullif(latitud::VARCHAR, 'nan')::DOUBLE AS latitude,
           nullif(longitud::VARCHAR, 'nan')::DOUBLE AS longitude,
           nullif(precio_m2_registradores::VARCHAR, 'nan')::DOUBLE AS price_m2,
           station_km, walk_minutes::DOUBLE AS walk_minutes,
           coalesce(access_band, 3) AS access_band, list_avg([slope, income_change]) AS trend_score
    FROM trimmed_gold AS g
    JOIN listed_areas USING (area_id)
    LEFT JOIN first_points ON first_points.barrio_nombre = g.area_name
    LEFT JOIN first_prices ON distrito = district
)
SELECT * REPLACE (
    coalesce(volatility, median(volatility) OVER ()) AS volatility,
    coalesce(income_mean, median(income_mean) OVER ()) AS income_mean,
    coalesce(income_median, median(income_median) OVER ()) AS income_median,
    coalesce(income_change, median(income_change) OVER ()) AS income_change,
    coalesce(centrality, median(centrality) OVER ()) AS centrality,
    coalesce(latitude, median(latitude) OVER ()) AS latitude,
    coalesce(longitude, median(longitude) OVER ()) AS longitude,
    coalesce(price_m2, median(price_m2) OVER ()) AS price_m2,
    coalesce(station_km, median(station_km) OVER ()) AS station_km,
    coalesce(walk_minutes, median(walk_minutes) OVER ()) AS walk_minutes)
FROM gappy
