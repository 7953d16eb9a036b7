-- uses: shapley_values, score_with_coefficients
WITH features AS (
    SELECT feature, avg(abs(contribution)) AS importance,
           if(min(feature_value) < max(feature_value) AND min(label) < max(label), corr(feature_value, label), NULL)
               AS label_correlation
    FROM shapley_values JOIN score_with_coefficients USING (area_id)
    GROUP BY feature
)
SELECT feature,
       if(feature = 'count_end', 'Venues (2026)',
          array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(feature, '_')], ' ')) AS feature_label,
       (row_number() OVER (ORDER BY round(importance, 12) DESC, feature))::INT AS position,
       importance, label_correlation
FROM features
