-- uses: score_with_coefficients, build_gold
SELECT area_id, s.area_name, probability, risk_band, count_end - count_start AS venue_change,
       100 * annual_growth AS growth_impact, 100 * acceleration AS acceleration_impact,
       100 * slope AS slope_impact,
       CASE sign(annual_growth) WHEN 1 THEN 'En alza' WHEN 0 THEN 'Estable' ELSE 'Desaceleración' END AS direction
FROM score_with_coefficients AS s JOIN build_gold USING (area_id)
