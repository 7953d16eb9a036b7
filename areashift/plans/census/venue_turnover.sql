-- uses: build_panel
WITH steps AS (
    SELECT month, lag(month) OVER (ORDER BY month) AS previous_month
    FROM (SELECT DISTINCT month FROM build_panel)
    QUALIFY previous_month IS NOT NULL
),
present AS (
    SELECT id_barrio_local, local_id, steps.*, true AS is_now
    FROM build_panel JOIN steps USING (month) WHERE es_hosteleria
),
past AS (
    SELECT id_barrio_local, local_id, steps.*, true AS was_before
    FROM build_panel JOIN steps ON build_panel.month = steps.previous_month WHERE es_hosteleria
)
SELECT id_barrio_local, month, previous_month, count(is_now) AS venues,
       count(*) FILTER (was_before IS NULL) AS opened, count(*) FILTER (is_now IS NULL) AS closed
FROM present FULL JOIN past USING (id_barrio_local, local_id, month, previous_month)
GROUP BY ALL
