"""Activity classification: hospitality flagging and name standardization."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, rlike, when

from areashift.functions.sql import ColumnOrName, literal, aliased_exprs
from areashift.functions.text import (
    build_alternation_regex,
    contains_any,
    contains_word,
    strip,
    clean_text,
    unaccent,
)
from areashift.periods import STUDY_CALENDAR, Calendar

# Keywords and activity codes that identify the hospitality sector.
HOSPITALITY_KEYWORDS = (
    "BAR",
    "CAFÉ",
    "CAFETERIA",
    "RESTAURANTE",
    "COMIDA RAPIDA",
    "PIZZERIA",
    "TABERNA",
    "PUB",
    "CERVECERIA",
    "BODEGA",
    "TERRAZA",
    "COCTELES",
    "GASTROBAR",
    "TAPAS",
)
HOSPITALITY_CODES = ("6311", "5610", "5630", "5520")
UNKNOWN_CODE = "0"

# Maps each standard activity name to the prefixes of the descriptions it replaces.
STANDARD_NAMES = {
    "BAR": ("BAR", "BARES", "CAFETERIA", "CAFETERIAS", "RESTAURANTE", "RESTAURANTES"),
    "RESTAURANTE": ("PIZZERIA", "PIZZERIAS", "COMIDA RAPIDA"),
}


@dataclass(frozen=True)
class SectorRule:
    """Identifies a business sector by a keyword in the upper-case description or by an exact activity code."""

    keywords: Sequence[str]
    codes: Sequence[str]

    def matches(self, description: str, code: str, whole_word: bool = False) -> Column:
        """Return a non-null match flag. Keywords match substrings (BAR in BARBERIA) unless ``whole_word`` is set."""
        has_keyword = contains_any(description, self.keywords)
        if whole_word:
            has_keyword &= contains_word(description, self.keywords)
        return coalesce(col(code).isin(*self.codes) | has_keyword, lit(False))


HOSPITALITY_RULE = SectorRule(HOSPITALITY_KEYWORDS, HOSPITALITY_CODES)


def flag_activities(
    activities: DataFrame, rule: SectorRule = HOSPITALITY_RULE
) -> DataFrame:
    """Return each raw activity with its cleaned description and its substring and whole-word sector flags."""
    return activities.select(
        "seq", "id_epigrafe", clean_text("desc_epigrafe").alias("description")
    ).withColumns(
        {
            "es_hosteleria": rule.matches("description", "id_epigrafe"),
            "whole_word": rule.matches("description", "id_epigrafe", whole_word=True),
        }
    )


def standardize_name(
    description: ColumnOrName,
    prefixes_by_name: Mapping[str, Sequence[str]] = STANDARD_NAMES,
) -> Column:
    """Map a description to its standard name by prefix, falling back to the trimmed, unaccented description."""
    normalized = unaccent(strip(description))
    cases = [
        when(
            rlike(normalized, lit(rf"\A{build_alternation_regex(prefixes)}( |\z)")),
            name,
        )
        for name, prefixes in prefixes_by_name.items()
    ]
    return coalesce(*cases, normalized)


def count_by_standard_name(
    cleaned: DataFrame, prefixes_by_name: Mapping[str, Sequence[str]] = STANDARD_NAMES
) -> DataFrame:
    """Count distinct ``premises`` and description variants (``spellings``) per month and standard name."""
    return cleaned.groupBy(
        "fecha",
        standardize_name("descripcion_actividad", prefixes_by_name).alias(
            "standard_name"
        ),
    ).agg(
        *aliased_exprs(
            premises="count(DISTINCT local_id)",
            spellings="count(DISTINCT descripcion_actividad)",
        )
    )


def compute_growth_by_activity(
    panel: DataFrame, calendar: Calendar = STUDY_CALENDAR
) -> DataFrame:
    """Compare premises counts between the calendar's first and last month for each activity code in the sector.

    Descriptions get reworded and may lose their keyword, but codes are stable. A code therefore belongs to the sector
    if most of its rows are flagged in either month, in which case all its rows are counted. Its ``description`` is
    the most frequent one in the later of the two months in which it has rows.
    """
    is_first_month = f"month = {literal(calendar.first)}"
    is_last_month = f"month = {literal(calendar.last)}"
    description_counts = (
        panel.filter(f"year IN ({calendar.first.year}, {calendar.last.year})")
        .filter(
            f"id_epigrafe != {literal(UNKNOWN_CODE)} AND ({is_first_month} OR {is_last_month})"
        )
        .groupBy("id_epigrafe", "descripcion_actividad", "es_hosteleria")
        .agg(
            *aliased_exprs(
                at_start=f"count_if({is_first_month})",
                at_end=f"count_if({is_last_month})",
            )
        )
    )
    majority_conditions = (
        f"2 * sum(if(es_hosteleria, {count_col}, 0)) > sum({count_col})"
        for count_col in ("at_start", "at_end")
    )
    code_counts = description_counts.groupBy("id_epigrafe").agg(
        *aliased_exprs(
            description="max(struct(at_end, at_start, descripcion_actividad)).descripcion_actividad",
            venues_start="sum(at_start)",
            venues_end="sum(at_end)",
            of_trade=" OR ".join(majority_conditions),
        )
    )
    change_expr = (
        "try_divide(100 * (venues_end - venues_start), venues_start) AS change_pct"
    )
    return code_counts.filter("of_trade").selectExpr("* EXCEPT (of_trade)", change_expr)
