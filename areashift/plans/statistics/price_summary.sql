-- uses: clean_prices
WITH levels AS (
    SELECT 'district' AS level, distrito, precio_m2_eur AS price, pct_cambio_yoy AS change
    FROM clean_prices WHERE distrito IS NOT NULL
    UNION ALL SELECT 'city', '', precio_m2_eur, pct_cambio_yoy FROM clean_prices
)
SELECT level, distrito, count(price) AS prices, avg(price) AS mean_price, stddev_samp(price) AS volatility,
       if(level = 'district' AND count(price) > 1,
          row_number() OVER (PARTITION BY level ORDER BY round(stddev_samp(price), 6) DESC NULLS LAST, distrito),
          NULL) AS volatility_rank,
       min(change) AS min_change, max(change) AS max_change, avg(change) AS mean_change,
       median(change) AS median_change, count(*) FILTER (change > 0) AS rises, count(*) FILTER (change < 0) AS falls
FROM levels
GROUP BY level, distrito
