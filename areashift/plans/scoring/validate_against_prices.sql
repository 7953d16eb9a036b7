-- uses: score_with_coefficients, match_registry_names
WITH ranked AS (
    SELECT *,
           rank() OVER (ORDER BY probability) + (count(*) OVER (PARTITION BY probability) - 1) / 2 AS risk_rank,
           rank() OVER (ORDER BY price_m2) + (count(*) OVER (PARTITION BY price_m2) - 1) / 2 AS price_rank
    FROM score_with_coefficients JOIN match_registry_names USING (area_id)
),
figures AS (
    SELECT count(*) AS areas, nullif(corr(probability, price_m2), 'NaN') AS pearson,
           nullif(corr(risk_rank, price_rank), 'NaN') AS spearman,
           quantile_cont(price_m2, 0.5) AS price_p50, quantile_cont(price_m2, 0.75) AS price_p75,
           avg(price_m2) FILTER (risk_band = 'ALTO') AS high_mean,
           avg(price_m2) FILTER (risk_band = 'BAJO') AS low_mean
    FROM ranked
)
SELECT *, (pearson > 0.60) IS TRUE AS pearson_ok, (spearman > 0.55) IS TRUE AS spearman_ok,
       (high_mean > price_p75) IS TRUE AS high_ok, (low_mean < price_p50) IS TRUE AS low_ok,
       (high_mean - low_mean > 1500) IS TRUE AS gap_ok
FROM figures
