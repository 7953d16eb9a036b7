"""Test reports against hand-computed results to catch bugs shared by a query and its SQL equivalent."""

import math
from datetime import date

from areashift.areas import crosswalk, demography, measures, momentum, prices
from areashift.census import activities, panel
from areashift.ml.encoding import encode_gold
from areashift.operators.spatial import spatial_autocorrelation
from areashift.periods import STUDY_CALENDAR, Calendar
from areashift.reports import price_checks
from tests.expected import assert_same_rows
from tests.made_up import make_raw_table

JANUARY, FEBRUARY, MARCH, APRIL = (date(2023, month, 1) for month in range(1, 5))
COUNTS_SCHEMA = "area_id int, month date, venues bigint"


def test_activity_growth_handles_changed_descriptions_and_keeps_codes_separate(table):
    first = STUDY_CALENDAR.first
    last = STUDY_CALENDAR.last
    rows = [
        *[(first, "103", "COMIDA RAPIDA", True)] * 2,
        *[(last, "103", "COMIDA RÁPIDA", False)] * 3,
        *[(first, "101", "CAFETERIA", True)] * 4,
        (last, "101", "CAFETERIA", True),
        (last, "5610", "RESTAURANTE", True),
        *[(last, "900", "FARMACIA", False)] * 2,
        (last, "900", "FARMACIA BARRIO", True),
        (last, "0", "BAR", True),
        (MARCH, "101", "CAFETERIA", True),
    ]
    rows = table(
        rows,
        "month date, id_epigrafe string, descripcion_actividad string, es_hosteleria boolean",
    )
    assert_same_rows(
        activities.compute_growth_by_activity(
            rows.selectExpr("*", "year(month) AS year")
        ),
        [
            ("103", "COMIDA RÁPIDA", 2, 3, 50),
            ("101", "CAFETERIA", 4, 1, -75),
            ("5610", "RESTAURANTE", 0, 1, None),
        ],
    )


def test_area_losing_all_venues_has_full_series_ending_in_zero(table):
    months = STUDY_CALENDAR.months
    census_df = table(zip(months[:5] + months[6:]), "month date")
    counts_df = table(
        [(1, months[0], 3), (1, months[1], 1), (2, months[9], 8)], COUNTS_SCHEMA
    )
    series_df = momentum.with_monthly_series(
        table([(1,)], "area_id int"), counts_df, census_df
    ).orderBy("month")
    assert [row.venues for row in series_df.collect()] == [
        3,
        1,
        0,
        0,
        0,
        None,
        *[0] * 47,
    ]


def test_densified_series_includes_deltas_and_moving_averages(table):
    counts_df = table([(1, JANUARY, 4), (1, MARCH, 5)], COUNTS_SCHEMA)
    dense_df = momentum.densify_series(
        table([(1,)], "area_id int"), counts_df, Calendar(JANUARY, MARCH)
    )
    assert_same_rows(
        dense_df,
        [(1, JANUARY, 4, None, 4), (1, FEBRUARY, 0, -4, 2), (1, MARCH, 5, 5, 3)],
    )


def test_relocations_and_activity_changes_count_as_closures(table):
    january_rows = [(local_id, 101, JANUARY, True) for local_id in (1, 2, 3)]
    march_rows = [
        (1, 101, MARCH, True),
        (2, 102, MARCH, True),
        (3, 101, MARCH, False),
        (4, 101, MARCH, True),
    ]
    schema = "local_id int, id_barrio_local int, month date, es_hosteleria boolean"
    turnover_df = panel.compute_venue_turnover(
        table([*january_rows, *march_rows, (9, 103, APRIL, False)], schema)
    )
    expected_march = [(101, MARCH, JANUARY, 2, 1, 2), (102, MARCH, JANUARY, 1, 1, 0)]
    assert_same_rows(
        turnover_df,
        [*expected_march, (101, APRIL, MARCH, 0, 0, 2), (102, APRIL, MARCH, 0, 0, 1)],
    )


def test_detects_count_changes_over_20_percent_since_last_observed_month(table):
    panel_df = table(
        [(1, JANUARY)] * 10 + [(1, FEBRUARY)] * 12 + [(1, APRIL)] * 9,
        "id_distrito_local int, month date",
    )
    assert_same_rows(
        panel.detect_count_jumps(panel_df), [(1, APRIL, FEBRUARY, 9, 12, -25)]
    )


def test_coverage_distinguishes_mapped_rows_from_matched_areas(table):
    totals_df = table(
        [(101, 5), (102, 3), (103, 2), (None, 1)], "id_barrio_local int, count bigint"
    )
    mapping_df = table([(101, 11), (102, 99)], "id_barrio_local int, cod_bar int")
    coverage_df = crosswalk.compute_mapping_coverage(
        "panel", totals_df, mapping_df, table([(11,), (12,)], "area_id int")
    )
    assert_same_rows(coverage_df, [("panel", 11, 8, 3, 1, 1, 2, False)])


def test_zero_population_area_is_imputed_from_district_with_city_fallback(table):
    rows = [
        (11, 100, 30.0),
        (12, 300, 50.0),
        (13, 0, 0.0),
        (21, 500, 70.0),
        (31, 0, 0.0),
    ]
    areas_df = table(rows, "area_id int, population bigint, mean_age double")
    imputed_df = measures.impute_demography(
        areas_df.selectExpr("*", "0D AS pct_foreign", "0D AS pct_under_30")
    )
    expected = [(12, 300, 50, "own"), (13, 200, 40, "district"), (31, 300, 50, "city")]
    assert_same_rows(
        imputed_df.filter("area_id IN (12, 13, 31)").select(
            *areas_df.columns, "source"
        ),
        expected,
    )


def test_tied_incomes_share_a_quintile(table):
    incomes_df = table(
        enumerate([10.0, 20.0, 20.0, 30.0, math.e**4 - 1, None]),
        "area_id int, income_mean double",
    )
    constant_exprs = [
        "0 AS count_end",
        "0 AS category_count",
        "0 AS population",
        "-1 AS density_proxy",
        "'x' AS zone",
    ]
    rows = (
        encode_gold(incomes_df.selectExpr("*", *constant_exprs))
        .orderBy("area_id")
        .collect()
    )
    assert [row.income_quintile for row in rows] == [1, 2, 2, 4, 5, None]
    assert (rows[3].income_onehot, rows[5].income_onehot, sum(rows[0].zone_onehot)) == (
        [0, 0, 0, 1, 0],
        [0] * 5,
        0,
    )
    assert (
        round(rows[4].log_income_mean, 9),
        rows[4].log_count_end,
        rows[4].log_density_proxy,
    ) == (4, 0, None)


def test_spatial_autocorrelation_is_positive_when_clustered_and_negative_when_dispersed(
    table,
):
    rows = [
        (1, 0.0, 1.0, 1.0),
        (2, 0.01, 1.0, 5.0),
        (3, 1.0, 5.0, 1.0),
        (4, 1.01, 5.0, 5.0),
        (5, None, 99.0, 99.0),
    ]
    points_df = table(
        rows, "key int, latitude double, alike double, unlike double"
    ).selectExpr("*", "0D AS longitude")
    autocorrelation_df = spatial_autocorrelation(
        points_df, "key", ["alike", "unlike"], k=1
    )
    assert_same_rows(autocorrelation_df, [("alike", 4, 1), ("unlike", 4, -1)])


def test_validates_risk_ranking_against_prices(table):
    rows = [
        (1, 0.1, "BAJO", 1000.0),
        (2, 0.3, "BAJO", 3000.0),
        (3, 0.5, "MEDIO", 2000.0),
        (4, 0.7, "ALTO", 4000.0),
    ]
    priced_df = table(
        rows, "area_id int, probability double, risk_band string, price_m2 double"
    )
    assert_same_rows(
        price_checks.validate_against_prices(priced_df),
        [(4, 0.8, 0.8, 2500, 3250, 4000, 2000, *[True] * 5)],
    )


def test_district_without_price_is_retained_but_excluded_from_correlation(table):
    scored_df = table(
        [("A", 0.1), ("A", 0.3), ("B", 0.6), ("C", 0.9), (None, 0.5)],
        "district string, probability double",
    )
    price_changes_df = table(
        [("A", 5.0), ("B", 1.0), ("D", 9.0)], "district string, price_change double"
    )
    expected = [("A", 2, 0.2, 5, -1), ("B", 1, 0.6, 1, -1), ("C", 1, 0.9, None, -1)]
    assert_same_rows(
        price_checks.validate_districts(scored_df, price_changes_df), expected
    )


def test_population_rolls_up_with_tied_ranks(spark):
    rows = [
        {
            "desc_distrito": "D",
            "desc_barrio": "a",
            "espanoleshombres": 6,
            "extranjerosmujeres": 4,
        },
        {"desc_distrito": "D", "desc_barrio": "b", "extranjeroshombres": 10},
        {"desc_distrito": "E", "desc_barrio": "c", "espanolesmujeres": 5},
    ]
    assert_same_rows(
        demography.rollup_population(
            make_raw_table(spark, "population_register", rows)
        ),
        [
            ("area", "D", "a", 10, 4, 40, 1.5, 1),
            ("area", "D", "b", 10, 10, 100, None, 1),
            ("area", "E", "c", 5, 0, 0, 0, 3),
            ("district", "D", None, 20, 14, 70, 4, 1),
            ("district", "E", None, 5, 0, 0, 0, 2),
            ("city", None, None, 25, 14, 56, 16 / 9, 1),
        ],
    )


def test_prices_are_summarized_at_district_and_city_level(table):
    rows = [("A", 10.0, 4.0), ("A", 20.0, -2.0), ("A", 30.0, 0.0), ("B", 20.0, None)]
    summary_df = prices.summarize_prices(
        table(rows, "distrito string, precio_m2_eur double, pct_cambio_yoy double")
    )
    assert_same_rows(
        summary_df,
        [
            ("district", "A", 3, 20, 10, 1, -2, 4, 2 / 3, 0, 1, 1),
            ("district", "B", 1, 20, *[None] * 6, 0, 0),
            ("city", "", 4, 20, math.sqrt(200 / 3), None, -2, 4, 2 / 3, 0, 1, 1),
        ],
    )
