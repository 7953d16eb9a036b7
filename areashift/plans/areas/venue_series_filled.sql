-- uses: listed_areas, monthly_venue_counts
WITH grid AS (
    SELECT area_id, unnest(generate_series(DATE '2022-02-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS month
    FROM listed_areas
),
filled AS (
    SELECT area_id, month, coalesce(venues, 0) AS venues
    FROM grid LEFT JOIN monthly_venue_counts USING (area_id, month)
)
SELECT *, venues - lag(venues) OVER series AS change, avg(venues) OVER (series ROWS 11 PRECEDING) AS moving_mean
FROM filled
WINDOW series AS (PARTITION BY area_id ORDER BY month)
