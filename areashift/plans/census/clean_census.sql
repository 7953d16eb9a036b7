-- uses: usable_census
WITH filled AS (
    SELECT * REPLACE (
        coalesce(nullif(descripcion_actividad, 'NULO EN ORIGEN'), 'DESCONOCIDO') AS descripcion_actividad,
        coalesce(rotulo, 'DESCONOCIDO') AS rotulo,
        coalesce(id_seccion, 'DESCONOCIDA') AS id_seccion,
        coalesce(desc_seccion, 'DESCONOCIDA') AS desc_seccion,
        coalesce(id_division, 'DESCONOCIDA') AS id_division,
        coalesce(desc_division, 'DESCONOCIDA') AS desc_division,
        coalesce(id_epigrafe, '0') AS id_epigrafe,
        coalesce(fecha_apertura, fecha) AS fecha_apertura)
    FROM usable_census
),
survivors AS (
    SELECT * FROM filled
    QUALIFY row_number() OVER (
        PARTITION BY fecha, local_id, id_distrito_local, desc_distrito_local, id_barrio_local,
                     desc_barrio_local, coordenada_x_local, coordenada_y_local, desc_situacion_local, rotulo,
                     cod_postal, id_seccion, desc_seccion, id_division, desc_division, id_epigrafe,
                     descripcion_actividad, fecha_apertura
        ORDER BY premises_seq, activity_seq) = 1
),
tidy AS (
    SELECT * REPLACE (
        descripcion_actividad.replace('ï»¿', '').replace('Â', '').replace('â€', '').replace('Ã', '').upper()
            AS descripcion_actividad,
        rotulo.replace('ï»¿', '').replace('Â', '').replace('â€', '').replace('Ã', '').upper() AS rotulo),
        coordenada_x_local.regexp_replace('^[\s\pZ]+|[\s\pZ]+$', '', 'g').replace(',', '.') AS x,
        coordenada_y_local.regexp_replace('^[\s\pZ]+|[\s\pZ]+$', '', 'g').replace(',', '.') AS y
    FROM survivors
)
SELECT premises_seq, activity_seq, year, fecha, local_id,
       coalesce(id_barrio_local, 0) AS id_barrio_local, desc_barrio_local,
       coalesce(id_distrito_local, 0) AS id_distrito_local, desc_distrito_local, fecha_apertura,
       if(x ~ '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', try_cast(x AS DOUBLE), NULL) AS coordenada_x_local,
       if(y ~ '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', try_cast(y AS DOUBLE), NULL) AS coordenada_y_local,
       descripcion_actividad,
       id_epigrafe IN ('6311', '5610', '5630', '5520') OR regexp_matches(
           descripcion_actividad,
           'BAR|CAFÉ|CAFETERIA|RESTAURANTE|COMIDA RAPIDA|PIZZERIA|TABERNA|PUB|CERVECERIA|BODEGA|TERRAZA|'
               || 'COCTELES|GASTROBAR|TAPAS') AS es_hosteleria,
       desc_division, id_division, id_epigrafe, rotulo
FROM tidy
