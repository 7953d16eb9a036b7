-- uses: build_panel, clean_population, build_crosswalk, listed_areas
WITH facts AS (
    SELECT 'panel' AS source, id_barrio_local, 1 AS one FROM build_panel
    UNION ALL SELECT 'venues', id_barrio_local, 1 FROM build_panel WHERE es_hosteleria
    UNION ALL SELECT 'population', cod_dist_barrio, 1 FROM clean_population
),
counts AS (
    SELECT source, count(one) AS total_rows, count(cod_bar) AS mapped_rows,
           count(one) - count(cod_bar) AS unmapped_rows,
           count(DISTINCT id_barrio_local) FILTER (cod_bar IS NULL) AS unmapped_ids,
           count(DISTINCT area_id) AS areas_reached, (SELECT count(*) FROM listed_areas) AS areas_expected
    FROM (VALUES ('panel'), ('venues'), ('population')) AS sources(source)
    LEFT JOIN facts USING (source)
    LEFT JOIN build_crosswalk USING (id_barrio_local)
    LEFT JOIN listed_areas ON area_id = cod_bar
    GROUP BY source
)
SELECT *, areas_reached = areas_expected AS complete FROM counts
