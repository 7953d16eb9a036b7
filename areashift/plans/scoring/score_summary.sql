-- uses: score_with_coefficients
SELECT band AS risk_band, count(area_id) AS areas,
       100 * count(area_id) / (SELECT greatest(count(*), 1) FROM score_with_coefficients) AS pct,
       min(probability) AS min_probability, max(probability) AS max_probability,
       avg(probability) AS mean_probability, median(probability) AS median_probability,
       stddev_pop(probability) AS stddev_probability
FROM (VALUES ('ALTO'), ('MEDIO'), ('BAJO'), ('ALL')) AS bands(band)
LEFT JOIN score_with_coefficients ON band IN (risk_band, 'ALL')
GROUP BY band
