-- The numeric features of trimmed gold in long form, nulls included.
-- uses: trimmed_gold
SELECT area_id::BIGINT AS area_id, label::INT AS label, feature, value
FROM (SELECT COLUMNS(* EXCLUDE (area_name, income_band, zone))::DOUBLE FROM trimmed_gold)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (area_id, label))))
