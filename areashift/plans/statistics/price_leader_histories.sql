-- uses: clean_prices
WITH latest AS (
    SELECT * FROM clean_prices
    WHERE anio = (SELECT max(anio) FROM clean_prices) AND distrito IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY distrito ORDER BY seq) = 1
),
leaders AS (
    SELECT distrito, (row_number() OVER (ORDER BY precio_m2_eur DESC, distrito))::INT AS leader_rank
    FROM latest
    WHERE precio_m2_eur IS NOT NULL
    QUALIFY leader_rank <= 5
)
SELECT seq, leader_rank, distrito, anio, precio_m2_eur FROM clean_prices JOIN leaders USING (distrito)
