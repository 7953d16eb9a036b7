-- The standard name of every cleaned activity description.
-- uses: clean_census
WITH plain AS (
    SELECT DISTINCT descripcion_actividad,
           descripcion_actividad.regexp_replace('^[\s\pZ]+|[\s\pZ]+$', '', 'g').translate('ÁÉÍÓÚÑ', 'AEIOUN') AS name
    FROM clean_census
)
SELECT descripcion_actividad,
       CASE WHEN split_part(name, ' ', 1)
                 IN ('BAR', 'BARES', 'CAFETERIA', 'CAFETERIAS', 'RESTAURANTE', 'RESTAURANTES') THEN 'BAR'
            WHEN split_part(name, ' ', 1) IN ('PIZZERIA', 'PIZZERIAS')
                 OR name || ' ' LIKE 'COMIDA RAPIDA %' THEN 'RESTAURANTE'
            ELSE name END AS standard_name
FROM plain
