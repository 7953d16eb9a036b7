-- uses: trimmed_gold, clean_catalogue
WITH measured AS (
    SELECT 'count_end' AS measure, 20 AS k, count_end::DOUBLE AS v FROM trimmed_gold
    UNION ALL SELECT 'income_mean', 15, income_mean FROM trimmed_gold
    UNION ALL SELECT 'surface_m2', 50, surface_m2 FROM clean_catalogue
),
bins AS (
    SELECT measure, min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi,
           unnest(range(1, k + 1))::INT AS bin
    FROM measured
    WHERE v IS NOT NULL
    GROUP BY measure, k
)
SELECT measure, bin, lo + (bin - 1) * (hi - lo) / k AS lower_edge, lo + bin * (hi - lo) / k AS upper_edge,
       count(*) FILTER (bin = if(v = hi, k, floor(1 + k * (v - lo) / (hi - lo)))) AS n
FROM bins JOIN measured USING (measure)
GROUP BY ALL
