-- uses: census_cells
SELECT year, column_name, count(*) - count(cell) AS nulls, 100 * (count(*) - count(cell)) / count(*) AS pct,
       CASE WHEN pct = 0 THEN 'none' WHEN pct > 90 THEN '>90' WHEN pct > 50 THEN '>50' WHEN pct > 20 THEN '>20'
            ELSE 'ok' END AS band
FROM census_cells
GROUP BY year, column_name
