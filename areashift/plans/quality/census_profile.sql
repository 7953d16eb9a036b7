-- uses: join_snapshots
SELECT year, count(*) AS total_rows, count(DISTINCT local_id) AS premises,
       count(DISTINCT desc_barrio_local) AS area_names, count(DISTINCT desc_distrito_local) AS district_names,
       count(DISTINCT id_epigrafe) AS activity_codes, count(DISTINCT fecha) AS months,
       min(fecha) AS first_month, max(fecha) AS last_month,
       100 * (count(*) / first_value(count(*)) OVER (ORDER BY year) - 1) AS growth_pct
FROM join_snapshots
GROUP BY year
