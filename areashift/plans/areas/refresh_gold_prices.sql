-- uses: enrich_gold
WITH merged AS (
    SELECT area_id, area_name, price_m2 AS old_price_m2,
           nullif(precio_m2_registradores::VARCHAR, 'nan')::DOUBLE AS incoming
    FROM enrich_gold
    LEFT JOIN registry_prices
      ON regexp_replace(barrio_nombre, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
       = regexp_replace(area_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
    QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY seq) = 1
)
SELECT area_id, area_name, old_price_m2, coalesce(incoming, median(incoming) OVER ()) AS price_m2,
       incoming IS NULL AS imputed
FROM merged
