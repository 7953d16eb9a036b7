-- uses: score_with_coefficients
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY probability DESC, area_id) AS overall, count(*) OVER () AS total
    FROM score_with_coefficients
),
views AS (
    SELECT 'all' AS view, overall AS turn, * FROM ranked
    UNION ALL SELECT 'highest', overall, * FROM ranked WHERE overall <= 15
    UNION ALL SELECT 'lowest', -overall, * FROM ranked WHERE overall > total - 15
    UNION ALL SELECT 'search', overall, * FROM ranked WHERE overall <= 15 AND area_name ILIKE '%al%'
)
SELECT view, row_number() OVER (PARTITION BY view ORDER BY turn) AS position, area_id, area_name, risk_band,
       round(100 * probability, 1) AS percent, count(*) OVER whole AS view_areas,
       avg(probability) OVER whole AS view_mean,
       first_value(area_name) OVER (PARTITION BY view ORDER BY overall) AS view_leader
FROM views
WINDOW whole AS (PARTITION BY view)
