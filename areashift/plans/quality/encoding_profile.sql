-- uses: census_cells
SELECT year, column_name, count(cell) AS filled, count(*) FILTER (regexp_matches(cell, 'ï»¿|Ã|â€|Â')) AS garbled
FROM census_cells
WHERE column_name NOT IN ('local_id', 'id_distrito_local', 'id_barrio_local', 'fx_carga_x', 'fx_carga_y')
GROUP BY ALL
