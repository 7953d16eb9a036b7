"""Clean and aggregate the population register, and derive each area's age structure and diversity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from areashift.areas.crosswalk import map_to_areas
from areashift.functions.parsing import parse_age
from areashift.functions.sql import exprs_by_name, literal, aliased_exprs
from areashift.operators.columns import drop_null_rows
from areashift.operators.ordering import rank_values
from areashift.runtime import materialize

NATIVE_COLUMNS = ("espanoleshombres", "espanolesmujeres")
FOREIGN_COLUMNS = ("extranjeroshombres", "extranjerosmujeres")
MALE_COLUMNS = ("espanoleshombres", "extranjeroshombres")
FEMALE_COLUMNS = ("espanolesmujeres", "extranjerosmujeres")

# Placeholders for annual growth and surface area, which cannot be derived from a single register snapshot.
ASSUMED_GROWTH = 0.02
ASSUMED_SURFACE_KM2 = 2.0

FEATURE_COLUMNS = [
    "population",
    "population_growth",
    "mean_age",
    "pct_foreign",
    "density_proxy",
    "pct_under_18",
    "diversity",
    "pct_under_30",
]


def clean_population(register: DataFrame) -> DataFrame:
    """Filter out rows without a census section and drop the load metadata columns."""
    valid_rows = drop_null_rows(register, ["cod_dist_seccion", "cod_seccion"])
    return valid_rows.drop("fx_carga", "fx_datos_ini", "fx_datos_fin")


def aggregate_population(
    population: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the demographic feature inputs per census area. A row-level sum with a null term counts as 0."""
    parsed = population.withColumns(
        {
            "age": parse_age("cod_edad_int"),
            **exprs_by_name(
                people=f"coalesce({' + '.join(NATIVE_COLUMNS + FOREIGN_COLUMNS)}, 0)"
            ),
        }
    )
    return parsed.groupBy("cod_dist_barrio", *group_cols).agg(
        *aliased_exprs(
            people="sum(people)",
            foreigners=f"sum(coalesce({' + '.join(FOREIGN_COLUMNS)}, 0))",
            years_lived="sum(coalesce(age * people, 0))",
            under_18="sum(if(age < 18, people, 0))",
            under_30="sum(if(age < 30, people, 0))",
        )
    )


def with_demography(
    areas: DataFrame, tallies: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Add population, mean age, percentages of foreign and young residents, and Gini-Simpson diversity.

    People of unknown age are included in every denominator. Areas without register rows get 0 for all features.
    """
    sum_exprs = {
        name: f"sum({name})" for name in tallies.columns if name != "cod_dist_barrio"
    }
    totals = (
        map_to_areas(tallies, crosswalk, "cod_dist_barrio")
        .groupBy("area_id")
        .agg(*aliased_exprs(**sum_exprs))
    )

    def zero_if_unpopulated(expr: str) -> str:
        return f"if(people > 0, {expr}, 0)"

    foreign_share = "try_divide(foreigners, people)"
    features = exprs_by_name(
        population="coalesce(people, 0)",
        population_growth=f"nvl2(people, {literal(ASSUMED_GROWTH)}, 0)",
        mean_age=zero_if_unpopulated("try_divide(years_lived, people)"),
        pct_foreign=zero_if_unpopulated(f"100 * {foreign_share}"),
        density_proxy=f"coalesce(people, 0) / {literal(ASSUMED_SURFACE_KM2)}",
        pct_under_18=zero_if_unpopulated("100 * try_divide(under_18, people)"),
        diversity=zero_if_unpopulated(
            f"1 - pow({foreign_share}, 2) - pow(1 - {foreign_share}, 2)"
        ),
        pct_under_30=zero_if_unpopulated("100 * try_divide(under_30, people)"),
    )
    return areas.join(totals, "area_id", "left").withColumns(features).drop(*sum_exprs)


def rollup_population(population: DataFrame) -> DataFrame:
    """Roll up totals by area, district and city, ranked by population within each ``level``.

    Unlike in ``aggregate_population``, each null count is treated as 0, so the row's other counts are still included.
    """

    def sum_expr(columns: tuple[str, ...]) -> str:
        return "sum(" + " + ".join(f"coalesce({name}, 0)" for name in columns) + ")"

    group_cols = ["desc_distrito", "desc_barrio"]
    area_totals = population.groupBy(*group_cols).agg(
        *aliased_exprs(
            men=sum_expr(MALE_COLUMNS),
            women=sum_expr(FEMALE_COLUMNS),
            abroad=sum_expr(FOREIGN_COLUMNS),
        )
    )
    level_totals = area_totals.rollup(*group_cols).agg(
        *aliased_exprs(
            level="CASE grouping_id() WHEN 0 THEN 'area' WHEN 1 THEN 'district' ELSE 'city' END",
            population="sum(men + women)",
            foreigners="sum(abroad)",
            pct_foreign="try_divide(100 * sum(abroad), sum(men + women))",
            sex_ratio="try_divide(sum(men), sum(women))",
        )
    )
    return rank_values(
        materialize(level_totals), "population", by=["level"], descending=True
    ).selectExpr(
        "level",
        *group_cols,
        "population",
        "foreigners",
        "pct_foreign",
        "sex_ratio",
        "rows_ahead + 1 AS position",
    )
