"""Clean, validate and query the official area catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, isnull

from areashift.functions.parsing import parse_number
from areashift.functions.sql import literal, aliased_exprs
from areashift.functions.text import normalize_name, strip
from areashift.operators.columns import require_columns, union_all
from areashift.operators.joins import lookup
from areashift.operators.ordering import keep_first, number_rows, top_k

REQUIRED_COLUMNS = ["seq", "coddis", "nomdis", "cod_bar", "nombre", "area"]

# An area code is the district code times ten, plus the area's number within the district.
DISTRICT_ID_EXPR = "(area_id - pmod(area_id, 10)) div 10"


def clean_catalogue(catalogue: DataFrame) -> DataFrame:
    """Select the required columns, parse the surface area and add a normalized name for matching."""
    return (
        require_columns(catalogue, REQUIRED_COLUMNS, "the area catalogue")
        .select(*REQUIRED_COLUMNS)
        .withColumns(
            {
                "surface_m2": parse_number("area", decimal_comma=True),
                "name_norm": normalize_name("nombre"),
            }
        )
        .drop("area")
    )


def find_invalid_surfaces(catalogue: DataFrame) -> DataFrame:
    """Return the raw catalogue rows whose surface area is non-null but cannot be parsed as a number."""
    non_null_rows = catalogue.filter("area IS NOT NULL").select(
        "seq", "cod_bar", "nombre", "area"
    )
    return non_null_rows.filter(isnull(parse_number("area", decimal_comma=True)))


def list_areas(catalogue: DataFrame) -> DataFrame:
    """Return one row per ``area_id``, with the ``area_name`` and ``district`` of its first catalogue row."""
    rows_with_code = catalogue.filter("cod_bar IS NOT NULL")
    return rows_with_code.groupBy(*aliased_exprs(area_id="cod_bar")).agg(
        *aliased_exprs(area_name="min_by(nombre, seq)", district="min_by(nomdis, seq)")
    )


def merge_by_area_name(areas: DataFrame, updates: DataFrame) -> DataFrame:
    """Left join ``updates`` on the stripped ``area_name``, keeping the first row by ``seq`` for each name.

    A column in ``updates`` overwrites an existing column of the same name, even for unmatched areas.
    """
    deduplicated = keep_first(
        updates.withColumn("_name", strip("area_name")), ["_name"], ["seq"]
    ).drop("seq", "area_name")
    return lookup(
        areas.drop(*deduplicated.columns).withColumn("_name", strip("area_name")),
        deduplicated,
        ["_name"],
    ).drop("_name")


def rank_by_surface(
    catalogue: DataFrame, num_largest: int = 10, num_smallest: int = 5
) -> DataFrame:
    """Return three rankings by surface area: the largest and smallest cleaned catalogue rows, and all districts."""
    rows_with_surface = catalogue.filter("surface_m2 IS NOT NULL")
    districts = (
        rows_with_surface.filter("nomdis IS NOT NULL")
        .groupBy("nomdis")
        .agg(*aliased_exprs(surface_m2="sum(surface_m2)", nombre="string(NULL)"))
    )
    rankings = {
        "largest": top_k(rows_with_surface, [desc("surface_m2"), "seq"], num_largest),
        "smallest": top_k(rows_with_surface, ["surface_m2", "seq"], num_smallest),
        "districts": number_rows(districts, [desc(F.round("surface_m2", 3)), "nomdis"]),
    }
    return union_all(
        ranking.selectExpr(
            f"{literal(name)} AS list_name",
            "bigint(position)",
            "nombre",
            "nomdis",
            "surface_m2",
        )
        for name, ranking in rankings.items()
    )
