-- uses: usable_census, build_panel
WITH early AS (
    SELECT strptime(fecha, '%Y%m')::DATE AS month, count(DISTINCT local_id) AS rows_before
    FROM usable_census
    WHERE fx_carga_x IS NULL OR fx_carga_x < DATE '2025-02-01'
    GROUP BY ALL
),
late AS (
    SELECT DISTINCT left(fecha, 4) AS year
    FROM (SELECT fecha, fx_carga FROM premises UNION ALL SELECT fecha, fx_carga FROM activities)
    WHERE fx_carga >= DATE '2025-02-01'
      AND regexp_full_match(fecha, '\d{4}(0[1-9]|1[0-2])') AND fecha BETWEEN '202202' AND '202606'
)
SELECT month, coalesce(any_value(rows_before), 0) AS rows_before, count(*) AS rows_after,
       count(*) FILTER (es_hosteleria) AS venues_after,
       strftime(month, '%Y') IN (SELECT year FROM late) AS rebuilt
FROM build_panel LEFT JOIN early USING (month)
GROUP BY month
