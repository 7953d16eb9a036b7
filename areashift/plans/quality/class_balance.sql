-- uses: rule_label
SELECT coalesce(origin, 'all') AS origin, count(*) AS areas, count(*) FILTER (label = 1) AS positives,
       count(*) FILTER (label = 0) AS negatives, 100 * positives / areas AS positive_pct,
       negatives / nullif(positives, 0) AS imbalance
FROM rule_label
GROUP BY ROLLUP (rule_label.origin)
