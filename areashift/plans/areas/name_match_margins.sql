-- uses: build_panel, clean_catalogue, name_similarity
SELECT id_barrio_local, desc_barrio_local, cod_bar, b AS matched_name, s.similarity,
       lead(cod_bar) OVER rivals AS rival_code, lead(b) OVER rivals AS rival_name,
       s.similarity - lead(s.similarity) OVER rivals AS margin
FROM (SELECT DISTINCT id_barrio_local, desc_barrio_local FROM build_panel)
JOIN name_similarity AS s
  ON a = desc_barrio_local.regexp_replace('^[\s\pZ]+|[\s\pZ]+$', '', 'g').upper().translate('ÁÉÍÓÚÑ', 'AEIOUN')
JOIN (SELECT name_norm, max(cod_bar) AS cod_bar FROM clean_catalogue GROUP BY name_norm)
  ON name_norm = b AND cod_bar IS NOT NULL
WHERE s.similarity > 0.75
WINDOW rivals AS (PARTITION BY id_barrio_local, desc_barrio_local ORDER BY s.similarity DESC, cod_bar DESC, b DESC)
QUALIFY row_number() OVER rivals = 1
