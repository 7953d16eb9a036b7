-- uses: scoring_inputs
SELECT area_id, area_name, label,
       1 / (1 + exp(-(-7 + 0.002 * count_end + 6 * annual_growth + 0.03 * pct_under_30 + 0.08 * income_mean
                      + 0.4 * income_change + centrality))) AS probability,
       CASE WHEN probability >= 0.65 THEN 'ALTO' WHEN probability >= 0.35 THEN 'MEDIO' ELSE 'BAJO' END AS risk_band
FROM scoring_inputs
