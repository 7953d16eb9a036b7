-- The great-circle distance from every located point to every station: the brute force that the spatial
-- joins are tested against.
SELECT seq, name,
       2 * 6371 * asin(sqrt(least(1,
           sin(radians(lat - latitud) / 2) ** 2
           + cos(radians(lat)) * cos(radians(latitud)) * sin(radians(lon - longitud) / 2) ** 2))) AS km
FROM area_coordinates JOIN metro_stations ON isfinite((latitud + longitud)::VARCHAR::DOUBLE)
