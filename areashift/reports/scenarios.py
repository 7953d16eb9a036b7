"""What-if scoring: all areas under all scenarios in one pass, with no shuffle."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from areashift.functions.sql import exprs_by_name, literal, format_literals, quoted
from areashift.ml.shapley import ScoringModel

FLAT_DELTA_TOLERANCE = 0.001


class Scenario(NamedTuple):
    """Percentage changes, one for each entry in ``SCENARIO_FEATURE_GROUPS``."""

    hospitality: float = 0.0
    income: float = 0.0
    youth: float = 0.0


# The features scaled by each Scenario field.
SCENARIO_FEATURE_GROUPS = {
    "hospitality": ("count_end", "annual_growth"),
    "income": ("income_mean", "income_change"),
    "youth": ("pct_under_30",),
}

SCENARIOS = {
    "base": Scenario(),
    "venues": Scenario(hospitality=50),
    "income": Scenario(income=10),
    "youth": Scenario(youth=10),
    "boom": Scenario(hospitality=100, income=50, youth=20),
    "slump": Scenario(hospitality=-50, income=-30, youth=-20),
}


def score_scenarios(
    df: DataFrame, model: ScoringModel, scenarios: Mapping[str, Scenario] = SCENARIOS
) -> DataFrame:
    """Return the adjusted features, new ``probability``, ``delta`` and ``direction`` for each area and scenario."""
    factor_structs = ", ".join(
        f"struct({literal(name)}, {format_literals(1 + pct / 100 for pct in scenario)})"
        for name, scenario in scenarios.items()
    )
    factor_columns = ", ".join(f"_{group}" for group in Scenario._fields)
    scaled_exprs = {
        name: f"{quoted(name)} * _{group}"
        for group, features in SCENARIO_FEATURE_GROUPS.items()
        for name in features
    }
    scenarios_df = (
        model.score(df)
        .withColumnRenamed("probability", "base_probability")
        .selectExpr(
            "*", f"inline(array({factor_structs})) AS (scenario, {factor_columns})"
        )
        .withColumns(exprs_by_name(**scaled_exprs))
    )
    return model.score(scenarios_df).selectExpr(
        "area_id",
        "scenario",
        *scaled_exprs,
        "base_probability",
        "probability",
        "probability - base_probability AS delta",
        f"""CASE WHEN delta > {literal(FLAT_DELTA_TOLERANCE)} THEN 'up'
                 WHEN delta < {literal(-FLAT_DELTA_TOLERANCE)} THEN 'down'
                 ELSE 'flat' END AS direction""",
    )
