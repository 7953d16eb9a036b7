-- uses: join_snapshots
WITH different AS (
    SELECT year, count(*) AS kinds
    FROM (SELECT DISTINCT * EXCLUDE (premises_seq, activity_seq) FROM join_snapshots)
    GROUP BY year
)
SELECT year, count(*) AS total_rows, count(*) - any_value(kinds) AS repeated_rows,
       count(*) - count(DISTINCT {'id': local_id, 'month': fecha}) AS repeated_premises_months,
       count(*) - count(DISTINCT {'id': local_id}) AS repeated_premises
FROM join_snapshots JOIN different USING (year)
GROUP BY year
