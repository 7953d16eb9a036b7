-- uses: refresh_gold_prices
SELECT area_id, 'changed' AS change, 'price_m2' AS column_name, old_price_m2 AS old_number, price_m2 AS new_number,
       NULL::VARCHAR AS old_text, NULL::VARCHAR AS new_text
FROM refresh_gold_prices
WHERE old_price_m2 IS DISTINCT FROM price_m2
  AND (abs(price_m2 - old_price_m2) < 1e-9 * greatest(least(abs(price_m2), abs(old_price_m2)), 1)) IS NOT TRUE
