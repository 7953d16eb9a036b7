-- uses: listed_areas, population_snapshots
WITH totals AS (
    SELECT area_id, snapshot, sum(people)::BIGINT AS population,
           if(population > 0, coalesce(sum(age * people), 0) / population, 0) AS mean_age,
           if(population > 0, 100 * sum(foreigners) / population, 0) AS pct_foreign,
           sum(if(age < 30, people, 0))::BIGINT AS young
    FROM population_snapshots SEMI JOIN listed_areas USING (area_id)
    GROUP BY area_id, snapshot
),
firsts AS (SELECT area_id, arg_min(young, snapshot) AS y FROM totals GROUP BY area_id)
SELECT t.*, p.snapshot AS previous_snapshot,
       if(p.population > 0, (t.population / p.population - 1) * 365.25 / (t.snapshot - p.snapshot), NULL)
           AS population_growth,
       if(y > 0, 100 * (t.young - y) / y, NULL) AS young_change_pct,
       coalesce(young_change_pct > 18, false) AS young_influx
FROM totals AS t
ASOF LEFT JOIN totals AS p ON t.area_id = p.area_id AND t.snapshot > p.snapshot
JOIN firsts ON firsts.area_id = t.area_id
