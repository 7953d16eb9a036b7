-- uses: listed_areas
SELECT area_id, area_name, nullif(latitud::VARCHAR, 'nan')::DOUBLE AS latitude,
       nullif(longitud::VARCHAR, 'nan')::DOUBLE AS longitude,
       count(seq) OVER (PARTITION BY area_id) AS matches, latitude IS NULL AS missing
FROM listed_areas LEFT JOIN area_coordinates ON barrio_nombre = area_name
