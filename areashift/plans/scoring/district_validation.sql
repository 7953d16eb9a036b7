-- uses: score_with_coefficients, listed_areas, clean_prices
WITH changes AS (
    SELECT distrito AS district, pct_cambio_yoy AS price_change
    FROM clean_prices
    WHERE anio = (SELECT max(anio) FROM clean_prices)
    QUALIFY row_number() OVER (PARTITION BY distrito ORDER BY seq) = 1
),
means AS (
    SELECT district, count(*) AS areas, avg(probability) AS mean_probability
    FROM score_with_coefficients JOIN listed_areas USING (area_id)
    WHERE district IS NOT NULL
    GROUP BY district
)
SELECT *, nullif(corr(mean_probability, price_change) OVER (), 'NaN') AS correlation
FROM means LEFT JOIN changes USING (district)
