-- uses: listed_areas, momentum_features, demographic_features, income_features, geographic_features, rule_label
SELECT * EXCLUDE (district, surface_m2, name_norm, points, origin)
FROM listed_areas
JOIN momentum_features USING (area_id)
JOIN demographic_features USING (area_id)
JOIN income_features USING (area_id)
JOIN geographic_features USING (area_id)
JOIN rule_label USING (area_id)
