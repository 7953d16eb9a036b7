-- uses: station_distances
SELECT seq, barrio_nombre, name AS station, round(km, 2) AS station_km,
       floor(km * 1000 / 200)::BIGINT AS walk_minutes,
       CASE WHEN km < 1 THEN 1 WHEN km < 2 THEN 2 ELSE 3 END AS access_band
FROM area_coordinates LEFT JOIN station_distances USING (seq)
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY round(km, 9), name) = 1
