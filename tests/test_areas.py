"""Tests for area features, labels and prices using hand-computed expected values."""

import re
from datetime import date

import pytest

from areashift.areas import (
    crosswalk,
    demography,
    enrichment,
    geography,
    income,
    labels,
    momentum,
    prices,
)
from areashift.census.panel import aggregate_panel
from areashift.periods import STUDY_CALENDAR
from areashift.plans.study import Study
from areashift.runtime import materialize
from tests.expected import assert_same_rows, get_physical_plan
from tests.made_up import make_raw_table

FIRST = STUDY_CALENDAR.first
LAST = STUDY_CALENDAR.last


@pytest.fixture
def areas(table):
    return lambda *ids: table(zip(ids), "area_id bigint")


def test_momentum_features(table, areas):
    series = {
        1: zip(STUDY_CALENDAR.months, range(100, 153)),
        2: [(FIRST, 2), (date(2022, 5, 1), 4), (LAST, 9)],
        3: [(date(2024, 1, 1), 3), (date(2024, 2, 1), 5)],
        4: [(FIRST, 4)],
    }
    aggregates_df = table(
        [
            (area, month, count, True, "BARES")
            for area, counts in series.items()
            for month, count in counts
        ]
        + [(5, None, 80, False, None)],
        "area_id bigint, month date, panel_rows bigint, es_hosteleria boolean, desc_division string",
    )
    assert_same_rows(
        momentum.with_momentum(areas(1, 2, 3, 4, 5), aggregates_df).select(
            "area_id", *momentum.COLUMNS
        ),
        [
            (1, 100, 152, 0.52 / 4.5, (11 / 141 - 0.11) / 0.11, 146.5, 1, 0, 52, 1, 0),
            (2, 2, 9, 3.5 / 4.5, 0, 5, 3.5, 4.5**0.5, 350, 1, 0),
            (3, 0, 0, 0, 0, 4, 2, None, 0, 1, 0),
            (4, 4, 0, -1 / 4.5, 0, 4, 0, 0, -100, 1, 0),
            (5, *[0] * 10),
        ],
    )


def test_unknown_ages_are_included_in_denominator(spark, table, areas):
    register_rows = [
        {
            "cod_dist_barrio": 101,
            "cod_edad_int": age,
            "espanoleshombres": natives,
            "extranjerosmujeres": foreigners,
        }
        | {"espanolesmujeres": 0, "extranjeroshombres": 0}
        for age, natives, foreigners in [
            ("10", 20, 0),
            ("25", 20, 10),
            ("100 o+", 10, 0),
            ("?", 20, 20),
        ]
    ]
    population_df = demography.aggregate_population(
        make_raw_table(spark, "population_register", register_rows)
    )
    crosswalk_df = table([(101, 11)], "id_barrio_local bigint, cod_bar bigint")
    features_df = demography.with_demography(areas(11, 12), population_df, crosswalk_df)
    assert_same_rows(
        features_df, [(11, 100, 0.02, 19.5, 30, 50, 20, 0.42, 50), (12, *[0] * 8)]
    )


def test_income_uses_strict_band_thresholds_and_distinguishes_missing_districts_from_nulls(
    spark, areas
):
    mean = income.MEAN_INDICATOR
    median = income.MEDIAN_INDICATOR
    records = [
        (1, mean, 2022, "30"),
        (1, mean, 2023, "33"),
        (1, median, 2023, "27.500"),
    ]
    records += [
        (2, mean, 2023, "35"),
        (3, mean, 2023, "25"),
        (5, mean, 2022, "40"),
        (5, median, 2023, "20"),
    ]
    rows = (
        dict(
            municipios="Madrid",
            distritos=f"28079 distrito 0{n}",
            indicador=name,
            periodo=year,
            total=total,
        )
        for n, name, year, total in records
    )
    income_df = income.pivot_district_income(
        income.clean_income(make_raw_table(spark, "income_indicators", rows))
    )
    assert_same_rows(
        income.with_income(areas(11, 21, 31, 41, 51), income_df),
        [
            (11, 33, 27.5, 10, "Medium", 1 / 6, 25),
            (21, 35, None, 0, "Medium", 0, 25),
            (31, 25, None, 0, "Low", 0, 40),
            (41, 0, 0, 0, "Low", 0, 40),
            (51, None, 20, None, "Low", 0, 40),
        ],
    )


def test_geography_features(table, areas):
    centroids = [
        (1, 440000, 4474000, 100),
        (2, 443000, 4478000, 300),
        (3, 434000, 4482000, 25),
    ]
    aggregates_df = table(
        [(area, n, float(x * n), n, float(y * n), n) for area, x, y, n in centroids]
        + [(4, 100, None, 0, None, 0)],
        "area_id bigint, panel_rows bigint, x_sum double, x_count bigint, y_sum double, y_count bigint",
    )
    assert_same_rows(
        geography.with_geography(areas(1, 2, 3, 4, 5), aggregates_df),
        [
            (1, 1, 0.5, "Sur-Oeste"),
            (2, 0.5, 0.75, "Norte-Este"),
            (3, 0, 0.2, "Norte-Oeste"),
            (4, None, 0.5, "Sur-Oeste"),
            (5, 0, 0, "Unknown"),
        ],
    )


def test_label_thresholds_are_strict_and_negative_override_takes_precedence(table):
    features_df = table(
        [
            (1, 30.0, 5.1, 150, 0.02),
            (2, 31.0, 5.2, 151, None),
            (3, 31.0, 5.2, 151, 1.0),
            (4, None, None, 0, 0.0),
        ],
        "area_id bigint, income_mean double, income_change double, count_end bigint, annual_growth double",
    )
    names = [(1, "Pena"), (2, None), (3, "Peña Vieja"), (4, "x"), (4, "LA PEÑA")]
    patterns_df = table(
        [("peña", 1), ("JA", 0), ("p.na", 1)], "pattern string, label int"
    )
    overrides_df = labels.match_overrides(
        table(names, "cod_bar bigint, nombre string"), patterns_df
    )
    assert_same_rows(
        labels.with_label(features_df, overrides_df).select(
            "area_id", "points", "label", "origin"
        ),
        [
            (1, 0, 0, "heurística(score=0)"),
            (2, 3, 1, "heurística(score=3)"),
            (3, 4, 0, "manual"),
            (4, 0, 1, "manual"),
        ],
    )


def test_manual_mapping_does_not_override_fuzzy_match(table):
    schema = "id_barrio_local bigint, cod_bar bigint"
    matches_df = table([(101, 11), (101, 12), (102, 12)], schema)
    crosswalk_df = crosswalk.build_crosswalk(
        matches_df, table([(102, 99), (103, 13)], schema)
    )
    assert_same_rows(
        crosswalk_df, [(101, 12, "fuzzy"), (102, 12, "fuzzy"), (103, 13, "manual")]
    )
    assert_same_rows(crosswalk.find_ambiguous_ids(matches_df), [(101, 2, 11, 12)])


def test_stale_price_is_imputed_with_median_across_areas(spark, table):
    records = [
        ("A", 2026, 100.0),
        ("A", 2026, 900.0),
        ("B", 2026, 400.0),
        ("C", 2025, 700.0),
    ]
    rows = (
        dict(seq=n, distrito=name, anio=year, precio_m2_eur=price)
        for n, (name, year, price) in enumerate(records)
    )
    history_df = prices.clean_prices(make_raw_table(spark, "district_prices", rows))
    priced_df = prices.with_latest_price(
        table(enumerate("AABC"), "area_id bigint, district string"), history_df
    )
    assert_same_rows(
        priced_df.select("area_id", "price_m2", "imputed"),
        [(0, 100, False), (1, 100, False), (2, 400, False), (3, 100, True)],
    )


def test_trend_score_skips_nulls(table):
    components_df = table(
        [(2.0, 10.0), (None, 10.0), (None, None)], "slope double, income_change double"
    )
    assert_same_rows(
        enrichment.with_trend_score(components_df).select("trend_score"),
        [(6,), (10,), (None,)],
    )


def test_gold_features_reuse_materialized_area_aggregates(spark, odd_dir):
    study = Study(spark, odd_dir)
    materialized_df = crosswalk.materialize_by_area(
        study.panel_tallies, study.crosswalk
    )
    assert_same_rows(
        materialized_df, study.area_tallies.select(*materialized_df.columns).collect()
    )
    assert "desc_barrio_local" not in get_physical_plan(study.features)


def test_venues_are_shuffled_by_area_before_months_are_exploded(table, areas):
    rows = [
        (1, 1, FIRST),
        (1, 1, LAST),
        (2, 1, FIRST),
        (2, 1, LAST),
        (3, 1, LAST),
        (4, 2, FIRST),
    ]
    panel_df = table(
        rows, "local_id bigint, id_barrio_local bigint, month date"
    ).selectExpr(
        "*",
        "true AS es_hosteleria",
        *(f"'A' AS {name}" for name in ("desc_barrio_local", "desc_division")),
        *(f"1D AS {name}" for name in ("coordenada_x_local", "coordenada_y_local")),
    )
    aggregates_df = materialize(
        aggregate_panel(panel_df).withColumnRenamed("id_barrio_local", "area_id")
    )
    assert_same_rows(
        momentum.count_monthly_venues(aggregates_df),
        [(1, FIRST, 2), (1, LAST, 3), (2, FIRST, 1)],
    )
    plan = get_physical_plan(momentum.with_momentum(areas(1, 2), aggregates_df))
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert shuffle_inputs and not any("month#" in columns for columns in shuffle_inputs)
