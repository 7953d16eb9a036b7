-- uses: build_panel, build_crosswalk
SELECT cod_bar AS area_id, month, count(*) AS venues
FROM build_panel JOIN build_crosswalk USING (id_barrio_local)
WHERE es_hosteleria
GROUP BY ALL
