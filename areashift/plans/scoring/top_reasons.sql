-- uses: shapley_values, score_with_coefficients
WITH ordered AS (
    SELECT area_id, list(feature ORDER BY round(abs(contribution), 9) DESC, feature) AS reasons
    FROM shapley_values
    GROUP BY area_id
)
SELECT area_id, area_name, if(probability >= 0.5, 1, 0) AS prediction, probability, risk_band,
       reasons[1] AS reason_1, reasons[2] AS reason_2, reasons[3] AS reason_3
FROM score_with_coefficients JOIN ordered USING (area_id)
