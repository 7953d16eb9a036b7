SELECT seq, coddis, nomdis, cod_bar, nombre,
       if(m2 ~ '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', try_cast(m2 AS DOUBLE), NULL) AS surface_m2,
       nombre.regexp_replace('^[\s\pZ]+|[\s\pZ]+$', '', 'g').upper().translate('ÁÉÍÓÚÑ', 'AEIOUN') AS name_norm
FROM (SELECT *, area.regexp_replace('^[\s\pZ]+|[\s\pZ]+$', '', 'g').replace(',', '.') AS m2 FROM area_catalogue)
