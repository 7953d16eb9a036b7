-- uses: venue_series_filled, population_snapshots, match_registry_names
WITH grid AS (SELECT area_id, month, venues FROM venue_series_filled),
people AS (
    SELECT area_id, month, snapshot AS population_snapshot, sum(people)::BIGINT AS population
    FROM grid JOIN population_snapshots USING (area_id)
    WHERE known_from <= last_day(month)
    GROUP BY area_id, month, snapshot
    QUALIFY row_number() OVER (PARTITION BY area_id, month ORDER BY snapshot DESC) = 1
),
means AS (
    SELECT distritos, periodo, avg(try_cast(amount AS DOUBLE)) AS total
    FROM (SELECT *, regexp_replace(total, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS amount FROM income_indicators)
    WHERE municipios ILIKE '%madrid%' AND distritos LIKE '28079%'
      AND indicador = 'Media de la renta por unidad de consumo'
      AND amount ~ '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
    GROUP BY ALL
),
income AS (
    SELECT area_id, month, periodo AS income_year, total AS income_mean
    FROM means JOIN income_releases USING (distritos, periodo)
    JOIN grid ON floor(area_id / 10) = try_cast(regexp_extract(distritos, 'distrito (\d+)', 1) AS BIGINT)
    WHERE known_from <= last_day(month)
    QUALIFY row_number() OVER (PARTITION BY area_id, month ORDER BY periodo DESC, distritos) = 1
),
prices AS (
    SELECT area_id, month, snapshot AS price_snapshot, precio_m2_registradores AS price_m2
    FROM grid JOIN match_registry_names USING (area_id) JOIN listed_areas USING (area_id)
    JOIN registry_price_history ON barrio_nombre = registry_name AND distrito = district
    WHERE known_from <= last_day(month) AND snapshot IS NOT NULL AND precio_m2_registradores::VARCHAR != 'nan'
    QUALIFY row_number() OVER (PARTITION BY area_id, month ORDER BY snapshot DESC, seq DESC) = 1
)
SELECT * FROM grid
LEFT JOIN people USING (area_id, month) LEFT JOIN income USING (area_id, month) LEFT JOIN prices USING (area_id, month)
