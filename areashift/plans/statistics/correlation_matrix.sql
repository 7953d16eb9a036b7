-- uses: gold_values
WITH pairs AS (
    SELECT a.feature AS feature_x, b.feature AS feature_y,
           if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM gold_values AS a JOIN gold_values AS b USING (area_id)
)
SELECT feature_x, feature_y, count(x) AS n,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY ALL
