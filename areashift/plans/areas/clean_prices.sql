-- NaN is recognised as text, since DuckDB would rule it out from Parquet statistics that omit it.
SELECT seq, distrito, anio, nullif(precio_m2_eur::VARCHAR, 'nan')::DOUBLE AS precio_m2_eur,
       nullif(pct_cambio_yoy::VARCHAR, 'nan')::DOUBLE AS pct_cambio_yoy
FROM district_prices
