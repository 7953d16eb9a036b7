-- uses: listed_areas, momentum_features, venue_series_filled, build_panel
WITH lists AS (
    SELECT 'fastest' AS list_name, row_number() OVER (ORDER BY round(annual_growth, 9) DESC, area_id) AS place, *
    FROM momentum_features
    UNION ALL
    SELECT 'slowest', row_number() OVER (ORDER BY round(annual_growth, 9), area_id), * FROM momentum_features
)
SELECT list_name, place::INT AS position, area_id, area_name, annual_growth, month,
       if(month IN (SELECT month FROM build_panel), venues, NULL) AS venues
FROM lists JOIN listed_areas USING (area_id) JOIN venue_series_filled USING (area_id)
WHERE place <= 5
