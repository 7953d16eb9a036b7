-- uses: gold_values
WITH centred AS (SELECT *, value - avg(value) OVER (PARTITION BY feature, label) AS residual FROM gold_values)
SELECT feature, count(value) FILTER (label = 1) AS positives, avg(value) FILTER (label = 1) AS positive_mean,
       count(value) FILTER (label = 0) AS negatives, avg(value) FILTER (label = 0) AS negative_mean,
       if(max(abs(residual)) > 1e-12,
          (positive_mean - negative_mean) / sqrt(sum(residual ** 2) / (count(value) - 2)), NULL) AS effect_size
FROM centred
GROUP BY feature
