SELECT p.seq AS premises_seq, a.seq AS activity_seq, left(p.fecha, 4)::INT AS year, p.fecha,
       p.id_local AS local_id, p.id_distrito_local, p.desc_distrito_local, p.id_barrio_local,
       p.desc_barrio_local, p.coordenada_x_local, p.coordenada_y_local, p.desc_situacion_local, p.rotulo,
       p.cod_postal, p.hora_apertura1, p.fx_carga AS fx_carga_x, a.id_seccion, a.desc_seccion,
       a.id_division, a.desc_division, a.id_epigrafe, a.desc_epigrafe AS descripcion_actividad,
       a.fx_datos_ini AS fecha_apertura, a.fx_carga AS fx_carga_y
FROM premises AS p
LEFT JOIN activities AS a ON a.id_local = p.id_local AND a.fecha = p.fecha
WHERE regexp_full_match(p.fecha, '\d{4}(0[1-9]|1[0-2])') AND p.fecha BETWEEN '202202' AND '202606'
