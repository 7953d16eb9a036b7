-- uses: listed_areas, name_similarity
WITH choices AS (
    SELECT area_id, seq AS registry_seq, barrio_nombre AS registry_name, similarity,
           precio_m2_registradores AS price_m2
    FROM registry_prices
    JOIN name_similarity
      ON a = barrio_nombre.regexp_replace('^[\s\pZ]+|[\s\pZ]+$', '', 'g').upper().translate('ÁÉÍÓÚÑ', 'AEIOUN')
    JOIN listed_areas ON name_norm = b AND district = distrito
    WHERE similarity > 0.75 AND precio_m2_registradores::VARCHAR != 'nan'
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY similarity DESC, area_id DESC) = 1
)
SELECT * FROM choices QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY similarity DESC, registry_seq) = 1
