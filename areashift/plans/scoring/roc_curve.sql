-- uses: score_with_coefficients, scoring_inputs
WITH scores AS (
    SELECT 'probability' AS scorer, probability AS score, label FROM score_with_coefficients
    UNION ALL SELECT 'count_end', count_end, label FROM scoring_inputs
),
duels AS (
    SELECT p.scorer, avg((1 + sign(p.score - n.score)) / 2) AS auc
    FROM scores AS p JOIN scores AS n ON p.scorer = n.scorer AND p.label = 1 AND n.label = 0
    GROUP BY ALL
),
points AS (
    SELECT scorer, threshold,
           count(*) FILTER (label = 1 AND score >= threshold) AS true_positives,
           count(*) FILTER (label = 0 AND score >= threshold) AS false_positives,
           true_positives / nullif(count(*) FILTER (label = 1), 0) AS tpr,
           false_positives / nullif(count(*) FILTER (label = 0), 0) AS fpr
    FROM (SELECT DISTINCT scorer, score AS threshold FROM scores) JOIN scores USING (scorer)
    GROUP BY scorer, threshold
)
SELECT scorer, row_number() OVER (PARTITION BY scorer ORDER BY threshold DESC) AS point, * EXCLUDE (scorer)
FROM points LEFT JOIN duels USING (scorer)
