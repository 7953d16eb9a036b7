"""Income features, published per district and inherited by its areas. Amounts are in thousands of euros."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, expr

from areashift.areas.catalogue import DISTRICT_ID_EXPR
from areashift.functions.parsing import parse_number
from areashift.functions.sql import exprs_by_name, literal, aliased_exprs
from areashift.operators.imputation import carry_forward
from areashift.operators.joins import lookup

# The city's name and municipal code in the source data, and the two indicators used for features.
CITY_NAME = "madrid"
CITY_CODE = "28079"
MEAN_INDICATOR = "Media de la renta por unidad de consumo"
MEDIAN_INDICATOR = "Mediana de la renta por unidad de consumo"

# Exclusive lower bounds on mean income for the bands, and the assumed low-income percentage for each band.
HIGH_INCOME_THRESHOLD = 35
MEDIUM_INCOME_THRESHOLD = 25
LOW_INCOME_PCT = {"High": 10.0, "Medium": 25.0, "Low": 40.0}

DISTRICT_NUMBER = "try_cast(regexp_extract(distritos, 'distrito ([0-9]+)') AS bigint)"
COLUMNS = [
    "income_mean",
    "income_median",
    "income_change",
    "income_band",
    "inequality",
    "pct_low_income",
]


@dataclass(frozen=True)
class IncomeYears:
    """Reference years: change is measured from ``first`` to ``last``; levels use the latest ``published`` year."""

    first: int = 2022
    published: int = 2023
    last: int = 2026


STUDY_YEARS = IncomeYears()


def is_in_city(city: str = CITY_NAME) -> Column:
    """Return a predicate for raw rows whose municipality contains the city name, ignoring case."""
    return expr(f"contains(lower(municipios), {literal(city.lower())})")


def clean_income(
    indicators: DataFrame,
    years: IncomeYears = STUDY_YEARS,
    city: str = CITY_NAME,
    city_code: str = CITY_CODE,
) -> DataFrame:
    """Apply ``compute_mean_income`` from the first year onwards and carry the published year forward to the last."""
    mean_income = compute_mean_income(
        indicators.filter(f"periodo >= {years.first}"), city, city_code
    )
    return carry_forward(
        mean_income, ["distritos", "indicador"], "periodo", years.published, years.last
    )


def compute_mean_income(
    indicators: DataFrame, city: str = CITY_NAME, city_code: str = CITY_CODE
) -> DataFrame:
    """Compute the mean ``total`` per city district, indicator and year.

    The source's thousands separator is parsed as a decimal point. Section and district rows are weighted equally.
    """
    return (
        indicators.filter(f"startswith(distritos, {literal(city_code)})")
        .filter("indicador IS NOT NULL AND periodo IS NOT NULL")
        .filter(is_in_city(city))
        .groupBy("distritos", "indicador", "periodo")
        .agg(avg(parse_number("total")).alias("total"))
        .filter("total IS NOT NULL")
    )


def average_income_over_years(indicators: DataFrame, years: range) -> DataFrame:
    """Average the available years into ``past_income`` per ``district_id``, breaking yearly ties by smallest name."""
    condition = f"indicador = {literal(MEAN_INDICATOR)} AND periodo BETWEEN {years[0]} AND {years[-1]}"
    by_district_year = compute_mean_income(indicators.filter(condition)).groupBy(
        *aliased_exprs(district_id=DISTRICT_NUMBER), "periodo"
    )
    yearly_income = by_district_year.agg(
        *aliased_exprs(total="min_by(total, distritos)")
    )
    return yearly_income.groupBy("district_id").agg(
        *aliased_exprs(past_income="avg(total)")
    )


def pivot_district_income(
    income: DataFrame, years: IncomeYears = STUDY_YEARS
) -> DataFrame:
    """Pivot cleaned income to one row per ``district_id``, the number in a name like 'Madrid distrito 01'.

    If several names give the same number, the smallest name wins for each indicator and year.
    """

    def pivot_expr(indicator: str, year: int) -> str:
        return f"min_by(total, if(indicador = {literal(indicator)} AND periodo = {year}, distritos, NULL))"

    return income.groupBy(*aliased_exprs(district_id=DISTRICT_NUMBER)).agg(
        *aliased_exprs(
            has_published=f"bool_or(periodo = {years.published})",
            has_last=f"bool_or(periodo = {years.last})",
            first_mean=pivot_expr(MEAN_INDICATOR, years.first),
            last_mean=pivot_expr(MEAN_INDICATOR, years.last),
            published_mean=pivot_expr(MEAN_INDICATOR, years.published),
            published_median=pivot_expr(MEDIAN_INDICATOR, years.published),
        )
    )


def with_income(areas: DataFrame, districts: DataFrame) -> DataFrame:
    """Add the income level, change, band and inequality of each area's district.

    If a district is missing a year, that year's values are 0; if it has the year but not the indicator,
    they are null. ``inequality`` is the absolute difference between mean and median as a fraction of the mean.
    """
    low_income_cases = " ".join(
        f"WHEN {literal(band)} THEN {literal(pct)}"
        for band, pct in LOW_INCOME_PCT.items()
    )
    return lookup(
        areas.withColumns(exprs_by_name(district_id=DISTRICT_ID_EXPR)),
        districts,
        ["district_id"],
    ).selectExpr(
        f"* EXCEPT ({', '.join(districts.columns)})",
        "if(has_published, published_mean, 0) AS income_mean",
        "if(has_published, published_median, 0) AS income_median",
        "if(first_mean > 0 AND has_last, try_divide(last_mean - first_mean, first_mean) * 100, 0) AS income_change",
        f"""CASE WHEN income_mean > {HIGH_INCOME_THRESHOLD} THEN 'High'
                 WHEN income_mean > {MEDIUM_INCOME_THRESHOLD} THEN 'Medium'
                 ELSE 'Low' END AS income_band""",
        """if(income_mean > 0 AND income_median > 0, try_divide(abs(income_mean - income_median), income_mean), 0)
           AS inequality""",
        f"CASE income_band {low_income_cases} END AS pct_low_income",
    )
