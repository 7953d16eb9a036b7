-- uses: momentum_features, income_features
WITH overridden AS (
    SELECT cod_bar AS area_id, min(label) AS known
    FROM area_catalogue JOIN label_overrides ON contains(lower(nombre), lower(pattern))
    GROUP BY ALL
)
SELECT area_id,
       if(income_mean > 30, 1, 0) + if(income_change > 5.1, 1, 0) + if(count_end > 150, 1, 0)
           + if(annual_growth > 0.02, 1, 0) AS points,
       coalesce(known, if(points >= 3, 1, 0)) AS label,
       if(known IS NULL, 'heurística(score=' || points || ')', 'manual') AS origin
FROM momentum_features JOIN income_features USING (area_id) LEFT JOIN overridden USING (area_id)
