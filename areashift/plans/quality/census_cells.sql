-- Every cell of the raw census as text.
-- uses: join_snapshots
SELECT year::INT AS year, column_name, cell
FROM (SELECT COLUMNS(* EXCLUDE (premises_seq, activity_seq))::VARCHAR FROM join_snapshots)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (year))))
