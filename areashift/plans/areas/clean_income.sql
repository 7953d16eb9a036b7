WITH means AS (
    SELECT distritos, indicador, periodo, avg(try_cast(amount AS DOUBLE)) AS total
    FROM (SELECT *, regexp_replace(total, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS amount FROM income_indicators)
    WHERE municipios ILIKE '%madrid%' AND distritos LIKE '28079%'
      AND indicador IS NOT NULL AND periodo IS NOT NULL
      AND amount ~ '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
    GROUP BY ALL
),
copies AS (SELECT distritos, indicador, unnest([2024, 2025, 2026]) AS later, total FROM means WHERE periodo = 2023)
SELECT * FROM means WHERE periodo >= 2022
UNION ALL
SELECT * FROM copies AS c(distritos, indicador, periodo, total)
ANTI JOIN means USING (distritos, indicador, periodo)
