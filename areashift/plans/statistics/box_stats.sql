-- uses: trimmed_gold, gold_values, score_with_coefficients
WITH memberships AS (
    SELECT area_id, 'label' AS grouped_by, label::VARCHAR AS group_name FROM trimmed_gold
    UNION ALL SELECT area_id, 'risk_band', risk_band FROM score_with_coefficients
    UNION ALL
    SELECT area_id, 'income_band', CASE income_band WHEN 'High' THEN 'ALTO' WHEN 'Medium' THEN 'MEDIO' ELSE 'BAJO' END
    FROM trimmed_gold
),
fenced AS (
    SELECT *, quantile_cont(value, 0.25) OVER box AS q1, median(value) OVER box AS median,
           quantile_cont(value, 0.75) OVER box AS q3,
           value < q1 - 1.5 * (q3 - q1) - 1e-9 OR value > q3 + 1.5 * (q3 - q1) + 1e-9 AS is_outlier
    FROM memberships JOIN gold_values USING (area_id)
    WHERE value IS NOT NULL
      AND feature IN ('income_mean', 'count_end', 'population', 'pct_foreign', 'slope', 'centrality')
    WINDOW box AS (PARTITION BY grouped_by, group_name, feature)
)
SELECT grouped_by, group_name, feature, count(*) AS n, q1, median, q3,
       min(value) FILTER (NOT is_outlier) AS whisker_low, max(value) FILTER (NOT is_outlier) AS whisker_high,
       count(*) FILTER (is_outlier) AS outliers
FROM fenced
GROUP BY ALL
