-- uses: trimmed_gold
WITH located AS (
    SELECT area_id, radians(latitud) AS lat, radians(longitud) AS lon,
           [annual_growth, slope, income_mean, income_change, pct_under_30, label] AS figures
    FROM trimmed_gold JOIN area_coordinates ON barrio_nombre = area_name
    QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY seq) = 1 AND isfinite((lat + lon)::VARCHAR::DOUBLE)
),
nearest AS (
    SELECT a.area_id, b.area_id AS neighbour_id
    FROM located AS a JOIN located AS b ON a.area_id != b.area_id
    QUALIFY row_number() OVER (
        PARTITION BY a.area_id
        ORDER BY sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2,
                 b.area_id) <= 5
),
scores AS (
    SELECT area_id, feature, (value - avg(value) OVER same) / nullif(stddev_pop(value) OVER same, 0) AS z
    FROM (
        SELECT area_id, unnest(figures) AS value,
               unnest(['annual_growth', 'slope', 'income_mean', 'income_change', 'pct_under_30', 'label']) AS feature
        FROM located
    )
    WHERE value IS NOT NULL
    WINDOW same AS (PARTITION BY feature)
)
SELECT own.feature, count(*) AS pairs, avg(own.z * other.z) AS morans_i
FROM nearest
JOIN scores AS own USING (area_id)
JOIN scores AS other ON other.area_id = neighbour_id AND other.feature = own.feature
GROUP BY ALL
