-- uses: build_gold, population_change, match_registry_names
WITH means AS (
    SELECT try_cast(regexp_extract(distritos, 'distrito (\d+)', 1) AS BIGINT) AS district_id,
           avg(try_cast(amount AS DOUBLE)) AS total
    FROM (SELECT *, regexp_replace(total, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS amount FROM income_indicators)
    WHERE municipios ILIKE '%madrid%' AND distritos LIKE '28079%' AND periodo BETWEEN 2015 AND 2020
      AND indicador = 'Media de la renta por unidad de consumo'
      AND amount ~ '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
    GROUP BY distritos, periodo
    QUALIFY row_number() OVER (PARTITION BY district_id, periodo ORDER BY distritos) = 1
),
past AS (SELECT district_id, avg(total) AS past_income FROM means GROUP BY district_id),
changes AS (
    SELECT area_id, precio_m2_registradores AS earlier,
           if(earlier > 0 AND earlier::VARCHAR != 'nan', 100 * (price_m2 - earlier) / earlier, NULL) AS price_change
    FROM match_registry_names JOIN listed_areas USING (area_id)
    JOIN registry_price_history ON barrio_nombre = registry_name AND distrito = district AND snapshot = '2025-07-01'
    QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY seq) = 1
),
areas AS (
    SELECT area_id, label, past_income,
           coalesce(round(past_income, 9) <= 25, false) AS low_income,
           count_start > 0 AND 10 * count_end >= 14 * count_start AS venue_boom,
           area_id IN (SELECT area_id FROM population_change AS p WHERE p.young_influx AND snapshot = '2026-07-01')
               AS young_influx,
           coalesce(acceleration > 1e-9, false) AS accelerating,
           low_income::INT + venue_boom::INT + accelerating::INT AS other_signs,
           price_change
    FROM build_gold LEFT JOIN past ON district_id = floor(area_id / 10) LEFT JOIN changes USING (area_id)
),
counted AS (
    SELECT * EXCLUDE (other_signs, price_change), other_signs + young_influx::INT AS signs, price_change FROM areas
),
verdict AS (
    SELECT covar_pop(label, price_change) / nullif(stddev_pop(label) * stddev_pop(price_change), 0)
               AS label_correlation,
           covar_pop(signs, price_change) / nullif(stddev_pop(signs) * stddev_pop(price_change), 0)
               AS signs_correlation
    FROM counted WHERE price_change IS NOT NULL
)
SELECT *, coalesce(label_correlation > 0.5, false) AS label_valid FROM counted, verdict
