-- uses: listed_areas, clean_prices
WITH priced AS (
    SELECT area_id, district, price_year, precio_m2_eur
    FROM (SELECT *, (SELECT max(anio) FROM clean_prices) AS price_year FROM listed_areas)
    LEFT JOIN clean_prices ON distrito = district AND anio = price_year
    QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY seq) = 1
)
SELECT area_id, district, price_year, coalesce(precio_m2_eur, median(precio_m2_eur) OVER ()) AS price_m2,
       precio_m2_eur IS NULL AS imputed
FROM priced
