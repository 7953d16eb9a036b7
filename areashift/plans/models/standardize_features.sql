-- uses: enriched_values
WITH filled AS (SELECT area_id, feature, coalesce(value, 0) AS value FROM enriched_values),
moments AS (
    SELECT feature, avg(value) AS feature_mean, if(min(value) = max(value), 0, stddev_pop(value)) AS feature_stddev
    FROM filled
    GROUP BY feature
)
SELECT area_id, feature, if(feature_stddev = 0, 0, (value - feature_mean) / feature_stddev) AS z,
       feature_mean, feature_stddev
FROM filled JOIN moments USING (feature)
