-- uses: enriched_values
SELECT area_id, label, list(coalesce(value, 0) ORDER BY position) AS features FROM enriched_values GROUP BY ALL
