-- uses: listed_areas, momentum_features
SELECT (row_number() OVER (ORDER BY round(annual_growth, 9) DESC, area_id))::INT AS position, area_id, area_name,
       count_start, count_end, annual_growth, acceleration, avg(annual_growth) OVER () AS mean_growth
FROM momentum_features JOIN listed_areas USING (area_id)
QUALIFY position <= 15
