"""Schemas of the raw input tables. ``seq`` is a row's position in load order; lower values were loaded earlier."""

RAW_SCHEMAS = {
    "premises": """
        seq bigint, fecha string, id_local bigint, id_distrito_local bigint, desc_distrito_local string,
        id_barrio_local bigint, desc_barrio_local string, coordenada_x_local string,
        coordenada_y_local string, desc_situacion_local string, rotulo string, cod_postal string,
        hora_apertura1 string, fx_carga timestamp_ntz""",
    "activities": """
        seq bigint, fecha string, id_local bigint, id_distrito_local bigint, id_barrio_local bigint,
        id_seccion string, desc_seccion string, id_division string, desc_division string,
        id_epigrafe string, desc_epigrafe string, fx_datos_ini string, fx_carga timestamp_ntz""",
    "census_lines": "folder string, file_name string, line_no bigint, line_bytes binary",
    "population_register": """
        desc_distrito string, desc_barrio string, cod_dist_barrio bigint, cod_dist_seccion bigint,
        cod_seccion bigint, cod_edad_int string, espanoleshombres bigint, espanolesmujeres bigint,
        extranjeroshombres bigint, extranjerosmujeres bigint, fx_carga string, fx_datos_ini string,
        fx_datos_fin string""",
    "income_indicators": """
        municipios string, distritos string, secciones string, indicador string, periodo int, total string""",
    "district_prices": """
        seq bigint, distrito string, anio int, precio_m2_eur double, pct_cambio_yoy double, fuente string,
        fecha_actualizacion string""",
    "area_catalogue": """
        seq bigint, coddis bigint, nomdis string, cod_bar bigint, nombre string, area string,
        barrio_may string, barrio_mt string""",
    "registry_prices": "seq bigint, barrio_nombre string, distrito string, precio_m2_registradores double",
    "area_coordinates": "seq bigint, barrio_nombre string, latitud double, longitud double",
    "metro_stations": "name string, lat double, lon double",
    "manual_crosswalk": "id_barrio_local bigint, cod_bar bigint",
    "label_overrides": "pattern string, label int",
    "population_history": """
        desc_distrito string, desc_barrio string, cod_dist_barrio bigint, cod_dist_seccion bigint,
        cod_seccion bigint, cod_edad_int string, espanoleshombres bigint, espanolesmujeres bigint,
        extranjeroshombres bigint, extranjerosmujeres bigint, snapshot date, known_from date""",
    "registry_price_history": """
        seq bigint, barrio_nombre string, distrito string, precio_m2_registradores double, snapshot date,
        known_from date""",
    "income_releases": "distritos string, periodo int, known_from date",
    "label_override_history": "pattern string, label int, known_from date",
}


def column_types(schema: str) -> dict[str, str]:
    """Parse a flat DDL schema, such as those in ``RAW_SCHEMAS``, into a mapping of column name to type."""
    return dict(column.split() for column in schema.split(","))
