-- The cleaned and mapped rows of the population history, and those of the register as its last snapshot.
-- uses: build_crosswalk
WITH snapshots AS (
    SELECT * FROM population_history
    UNION ALL BY NAME
    SELECT *, DATE '2026-07-01' AS snapshot FROM population_register
)
SELECT cod_bar AS area_id, snapshot, known_from,
       coalesce(espanoleshombres + espanolesmujeres + extranjeroshombres + extranjerosmujeres, 0) AS people,
       coalesce(extranjeroshombres + extranjerosmujeres, 0) AS foreigners,
       regexp_replace(cod_edad_int, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS written,
       CASE WHEN written = '100 o+' THEN 100
            WHEN written ~ '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' THEN try_cast(written AS DOUBLE) END AS age
FROM snapshots JOIN build_crosswalk ON id_barrio_local = cod_dist_barrio
WHERE snapshot IS NOT NULL AND cod_dist_seccion IS NOT NULL AND cod_seccion IS NOT NULL
