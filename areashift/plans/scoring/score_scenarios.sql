-- uses: scoring_inputs, score_with_coefficients
WITH variants AS (
    SELECT *, unnest(['base', 'venues', 'income', 'youth', 'boom', 'slump']) AS scenario,
           1 + unnest([0, 50, 0, 0, 100, -50]) / 100 AS venues,
           1 + unnest([0, 0, 10, 0, 50, -30]) / 100 AS income,
           1 + unnest([0, 0, 0, 10, 20, -20]) / 100 AS youth
    FROM scoring_inputs
),
rescored AS (
    SELECT area_id, scenario,
           1 / (1 + exp(7 - venues * (0.002 * count_end + 6 * annual_growth) - youth * 0.03 * pct_under_30
                        - income * (0.08 * income_mean + 0.4 * income_change) - centrality)) AS probability
    FROM variants
)
SELECT rescored.*, rescored.probability - original.probability AS delta,
       CASE WHEN delta > 0.001 THEN 'up' WHEN delta < -0.001 THEN 'down' ELSE 'flat' END AS direction
FROM rescored JOIN score_with_coefficients AS original USING (area_id)
