-- uses: momentum_features, demographic_features, income_features, geographic_features
WITH blocks AS (
    SELECT 'momentum_features' AS block, area_id, count_end AS signal,
           [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM momentum_features
    UNION ALL
    SELECT 'demographic_features', area_id, population, [UNPACK(COLUMNS(*)::VARCHAR)] FROM demographic_features
    UNION ALL
    SELECT 'income_features', area_id, income_mean, [UNPACK(COLUMNS(*)::VARCHAR)] FROM income_features
    UNION ALL
    SELECT 'geographic_features', area_id, proximity, [UNPACK(COLUMNS(*)::VARCHAR)] FROM geographic_features
)
SELECT block, count(*) AS total_rows, count(*) - count(DISTINCT area_id) AS repeated_keys,
       sum(len(cells) - list_count(cells))::BIGINT AS null_cells, count(*) FILTER (signal > 0) AS covered_areas
FROM blocks
GROUP BY block
