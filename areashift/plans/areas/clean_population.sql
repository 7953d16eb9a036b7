SELECT * EXCLUDE (fx_carga, fx_datos_ini, fx_datos_fin)
FROM population_register
WHERE cod_dist_seccion IS NOT NULL AND cod_seccion IS NOT NULL
