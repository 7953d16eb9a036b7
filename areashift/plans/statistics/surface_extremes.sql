-- uses: clean_catalogue
WITH measured AS (SELECT * FROM clean_catalogue WHERE surface_m2 IS NOT NULL)
SELECT 'largest' AS list_name, row_number() OVER (ORDER BY surface_m2 DESC, seq) AS position,
       nombre, nomdis, surface_m2
FROM measured QUALIFY position <= 10
UNION ALL
SELECT 'smallest', row_number() OVER (ORDER BY surface_m2, seq) AS position, nombre, nomdis, surface_m2
FROM measured QUALIFY position <= 5
UNION ALL
SELECT 'districts', row_number() OVER (ORDER BY round(sum(surface_m2), 3) DESC, nomdis), NULL, nomdis, sum(surface_m2)
FROM measured WHERE nomdis IS NOT NULL GROUP BY nomdis
