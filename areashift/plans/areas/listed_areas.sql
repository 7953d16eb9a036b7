-- Each catalogued area, as its first row describes it.
-- uses: clean_catalogue
SELECT cod_bar AS area_id, nombre AS area_name, nomdis AS district, surface_m2, name_norm
FROM clean_catalogue
WHERE cod_bar IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cod_bar ORDER BY seq) = 1
