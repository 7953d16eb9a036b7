-- uses: match_area_names
SELECT id_barrio_local, max(cod_bar) AS cod_bar, 'fuzzy' AS origin FROM match_area_names GROUP BY id_barrio_local
UNION ALL
SELECT id_barrio_local, cod_bar, 'manual' FROM manual_crosswalk ANTI JOIN match_area_names USING (id_barrio_local)
