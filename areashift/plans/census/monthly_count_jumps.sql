-- uses: build_panel
WITH series AS (
    SELECT id_distrito_local, month, lag(month) OVER district AS previous_month,
           count(*) AS premises, lag(count(*)) OVER district AS previous_premises
    FROM build_panel
    GROUP BY id_distrito_local, month
    WINDOW district AS (PARTITION BY id_distrito_local ORDER BY month)
)
SELECT *, 100 * (premises - previous_premises) / previous_premises AS change_pct
FROM series
WHERE 5 * abs(premises - previous_premises) > previous_premises
