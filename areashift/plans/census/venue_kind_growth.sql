-- uses: build_panel
WITH ends AS (
    SELECT *, month = DATE '2026-06-01' AS is_last FROM build_panel
    WHERE id_epigrafe != '0' AND month IN (DATE '2022-02-01', DATE '2026-06-01')
),
wordings AS (
    SELECT id_epigrafe, descripcion_actividad AS description FROM ends GROUP BY id_epigrafe, description
    QUALIFY row_number() OVER (
        PARTITION BY id_epigrafe ORDER BY count(*) FILTER (is_last) DESC, count(*) DESC, description DESC) = 1
)
SELECT id_epigrafe, description, count(*) FILTER (NOT is_last) AS venues_start, count(*) FILTER (is_last) AS venues_end,
       100 * (venues_end - venues_start) / nullif(venues_start, 0) AS change_pct
FROM ends JOIN wordings USING (id_epigrafe)
WHERE id_epigrafe IN (SELECT id_epigrafe FROM ends GROUP BY id_epigrafe, month HAVING avg(es_hosteleria::INT) > 0.5)
GROUP BY id_epigrafe, description
