WITH names AS (SELECT DISTINCT folder, file_name FROM census_lines),
months AS (
    SELECT strftime(month, '%Y%m') AS fecha
    FROM generate_series(DATE '2022-02-01', DATE '2026-06-01', INTERVAL 1 MONTH) AS calendar(month)
),
found AS (
    SELECT offices.folder, fecha,
           min(file_name) FILTER (file_name LIKE '%locales%') AS premises_file,
           min(file_name) FILTER (file_name LIKE '%actividades%') AS activities_file,
           count(*) FILTER (file_name LIKE '%locales%') AS premises_matches,
           count(*) FILTER (file_name LIKE '%actividades%') AS activities_matches
    FROM (SELECT DISTINCT folder, unnest((SELECT list(fecha) FROM months)) AS fecha FROM names) AS offices
    LEFT JOIN names ON names.folder = offices.folder AND file_name LIKE fecha || '%.csv'
    GROUP BY ALL
)
SELECT *, premises_file IS NOT NULL AND activities_file IS NOT NULL AS complete,
       count(premises_file) OVER office + count(activities_file) OVER office AS files_found,
       106::BIGINT AS files_expected
FROM found
WINDOW office AS (PARTITION BY folder)
