-- uses: build_panel, clean_catalogue, name_similarity
SELECT id_barrio_local, desc_barrio_local, cod_bar, b AS matched_name, round_even(s.similarity, 3) AS similarity
FROM (SELECT DISTINCT id_barrio_local, desc_barrio_local FROM build_panel)
JOIN name_similarity AS s
  ON a = desc_barrio_local.regexp_replace('^[\s\pZ]+|[\s\pZ]+$', '', 'g').upper().translate('ÁÉÍÓÚÑ', 'AEIOUN')
JOIN clean_catalogue ON name_norm = b AND cod_bar IS NOT NULL
WHERE s.similarity > 0.75
QUALIFY row_number() OVER (
    PARTITION BY id_barrio_local, desc_barrio_local ORDER BY s.similarity DESC, cod_bar DESC, b DESC) = 1
