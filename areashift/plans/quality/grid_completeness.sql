-- uses: clean_income
WITH cells AS (
    SELECT 'income_indicators' AS dataset, distritos AS place, indicador AS measure, periodo AS year
    FROM income_indicators
    UNION ALL SELECT 'clean_income', distritos, indicador, periodo FROM clean_income
    UNION ALL SELECT 'district_prices', distrito, 'price', anio FROM district_prices
),
grids AS (
    SELECT dataset, count(*) AS total_rows,
           count(DISTINCT place) * count(DISTINCT measure) * count(DISTINCT year) AS expected_rows,
           min(year) AS first_year, max(year) AS last_year, list(DISTINCT year) AS years
    FROM cells
    GROUP BY dataset
)
SELECT dataset, total_rows, expected_rows, 100 * total_rows / nullif(expected_rows, 0) AS completeness_pct,
       first_year, last_year,
       [y::INT FOR y IN range(first_year, last_year) IF NOT list_contains(years, y)] AS missing_years,
       if(last_year IS NULL, NULL, greatest(2026 - last_year, 0)) AS years_behind
FROM grids
