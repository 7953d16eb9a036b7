-- uses: gold_values
SELECT (row_number() OVER (ORDER BY round(corr(value, label), 9) DESC, feature))::INT AS position,
       feature, corr(value, label) AS correlation
FROM gold_values
WHERE value IS NOT NULL
GROUP BY feature
HAVING min(value) < max(value) AND min(label) < max(label)
QUALIFY position <= 10
