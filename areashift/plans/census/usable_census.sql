-- The joined rows that cleaning starts from, with their postcodes filled.
-- uses: join_snapshots
WITH usable AS (
    SELECT * FROM join_snapshots
    WHERE local_id IS NOT NULL AND desc_barrio_local IS NOT NULL
      AND coordenada_x_local IS NOT NULL AND coordenada_y_local IS NOT NULL
),
usual AS (
    SELECT year, cod_postal AS usual_postcode FROM usable
    WHERE cod_postal IS NOT NULL
    GROUP BY year, cod_postal
    QUALIFY row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, cod_postal) = 1
)
SELECT usable.* REPLACE (coalesce(cod_postal, usual_postcode, '28000') AS cod_postal),
       usable.cod_postal IS NULL AS imputed
FROM usable LEFT JOIN usual USING (year)
