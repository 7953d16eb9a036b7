"""Tests for census cleaning and panel construction using hand-computed expected values."""

import re
from datetime import date

import pytest

from areashift.census import cleaning
from areashift.census.activities import SectorRule, flag_activities
from areashift.census.cleaning import clean_and_account, clean_census, impute_postcodes
from areashift.census.panel import (
    build_panel,
    explode_months,
    repartition_by_premises,
    deduplicate_premises_months,
    aggregate_panel,
)
from areashift.census.snapshots import Census
from areashift.functions.sql import aliased_exprs
from areashift.operators import joins
from areashift.periods import Calendar
from areashift.plans.study import Study
from areashift.runtime import materialize
from tests.expected import assert_same_rows, get_physical_plan
from tests.made_up import DEFAULT_ACTIVITY_ROW, DEFAULT_PREMISES_ROW, make_raw_table


@pytest.fixture
def census(spark):
    """Return a factory that builds a census from overrides of the default rows, with ``seq`` in input order."""

    def make_census(premises, activities):
        return Census.of(
            make_raw_table(
                spark,
                "premises",
                (
                    DEFAULT_PREMISES_ROW | {"seq": seq} | row
                    for seq, row in enumerate(premises)
                ),
            ),
            make_raw_table(
                spark,
                "activities",
                (
                    DEFAULT_ACTIVITY_ROW | {"seq": seq} | row
                    for seq, row in enumerate(activities)
                ),
            ),
        )

    return make_census


def test_keywords_match_substrings_and_are_accent_sensitive(spark):
    cases = [
        ("barberia", "1", True, False),
        ("PUB2", "1", True, False),
        ("CAFÉ-BAR", "1", True, True),
        ("CAFETERÍA", "1", False, False),
        (None, "5610", True, True),
        (None, "05610", False, False),
        (None, None, False, False),
    ]
    rows = (
        {"seq": n, "desc_epigrafe": case[0], "id_epigrafe": case[1]}
        for n, case in enumerate(cases)
    )
    flags_df = flag_activities(make_raw_table(spark, "activities", rows)).select(
        "seq", "es_hosteleria", "whole_word"
    )
    assert_same_rows(flags_df, [(n, *case[2:]) for n, case in enumerate(cases)])


def test_postcode_imputation_uses_mode_of_joined_rows_and_lowest_value_on_ties(census):
    premises = [
        {"id_local": 1, "cod_postal": "28009"},
        {"id_local": 2, "cod_postal": "28001"},
        {"id_local": 3},
        {"id_local": 1, "fecha": "202401", "cod_postal": "28002"},
        {"id_local": 2, "fecha": "202401", "cod_postal": "28001"},
        {"id_local": 3, "fecha": "202401"},
        {"id_local": 3, "fecha": "202501"},
    ]
    imputed_df = (
        impute_postcodes(census(premises, [{}, {}]))
        .filter("imputed")
        .select("year", "cod_postal")
    )
    assert_same_rows(imputed_df, [(2023, "28009"), (2024, "28001"), (2025, "28000")])


def test_deduplicates_after_filling_nulls_and_before_parsing(census):
    premises = [
        {},
        {"rotulo": "DESCONOCIDO", "hora_apertura1": "9:00"},
        {"coordenada_x_local": "440000.5"},
    ]
    activities = [{"desc_epigrafe": "NULO EN ORIGEN"}, {"desc_epigrafe": None}]
    cleaned_df = clean_census(census(premises, activities)).select(
        "premises_seq", "activity_seq", "coordenada_x_local"
    )
    assert_same_rows(cleaned_df, [(0, 0, 440000.5), (2, 0, 440000.5)])


def test_panel_keeps_first_valid_row_and_first_activity(census):
    raw_census = census(
        [{"coordenada_x_local": None}, {"rotulo": "first"}, {"rotulo": "correction"}],
        [{"desc_epigrafe": "FARMACIA"}, {"desc_epigrafe": "BAR"}],
    )
    for panel_df in (
        build_panel(raw_census),
        deduplicate_premises_months(clean_census(raw_census)),
    ):
        assert_same_rows(
            panel_df.select("month", "rotulo", "es_hosteleria"),
            [(date(2023, 1, 1), "FIRST", False)],
        )


def test_file_rows_are_ordered_after_table_rows_and_get_numeric_ids(census, table):
    file_rows = [
        ("a", 2, "1.0", "a2"),
        ("b", 2, " 7", "b2"),
        ("a", 9, "7.5", "a9"),
        ("a", 3, "S/N", "a3"),
        ("a", 4, None, "a4"),
    ]
    ingested_df = table(
        file_rows, "folder string, premises_line bigint, local_id string, rotulo string"
    ).selectExpr(
        "*",
        "bigint(NULL) AS activity_line",
        "'202301' AS fecha",
        "2023 AS year",
        *(
            f"'1' AS {name}"
            for name in (
                "desc_barrio_local",
                "coordenada_x_local",
                "coordenada_y_local",
            )
        ),
    )
    panel_df = deduplicate_premises_months(
        clean_census(census([{"seq": 50, "rotulo": "table"}], []), ingested_df)
    )
    expected = [(1, 101, "TABLE"), (7, 0, "A9"), (0, 0, "A3")]
    assert_same_rows(panel_df.select("local_id", "id_barrio_local", "rotulo"), expected)


def test_panel_plan_prunes_columns_pushes_down_filters_and_has_no_python_udfs(
    spark, data_root
):
    plan = get_physical_plan(
        aggregate_panel(Study(spark, f"{data_root}/sf0.001").panel)
    )
    operators = plan.split("\n\n")[0]
    assert operators.count("Exchange") == 3
    assert "Python" not in operators and "Broadcast" not in operators
    assert "In(fecha" in plan and "IsNotNull(desc_barrio_local)" in plan
    assert "rotulo" not in plan and "cod_postal" not in plan


@pytest.mark.parametrize("clean", [clean_census, clean_and_account])
def test_cleaning_scans_and_shuffles_each_join_input_once(spark, data_root, clean):
    cleaned_df = clean(Study(spark, f"{data_root}/sf0.001").census)
    cleaned_df.toArrow()
    operators = get_physical_plan(cleaned_df).split("== Initial Plan ==")[0]
    assert operators.count("Scan parquet") == operators.count("ReusedExchange") == 2


def test_filter_on_joined_census_is_pushed_down_to_every_scan(spark, data_root):
    plan = get_physical_plan(
        Study(spark, f"{data_root}/sf0.001").census.joined().filter("fecha = '202301'")
    )
    pushed_filters = [
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    ]
    assert len(pushed_filters) >= 2 and all(
        "EqualTo(fecha,202301)" in line for line in pushed_filters
    )


@pytest.fixture
def town(census, monkeypatch):
    """Return a census of 2,000 premises over three months, lowering ``ROWS_PER_TASK`` to force many partitions."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 500)
    rows = [
        {"id_local": n, "fecha": month}
        for month in ("202301", "202302", "202303")
        for n in range(2000)
    ]
    return census(rows, rows)


def get_shuffle_partition_counts(df):
    """Return the plan's explicit shuffle partition counts, excluding shuffles sized by adaptive query execution."""
    return [
        int(count)
        for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(df))
    ]


def test_skewed_null_premises_ids_are_processed_separately_and_counted_once(census):
    raw_census = census([{"id_local": None}], [{}])
    null_ids_df = raw_census.premises.selectExpr(
        "*", "explode(sequence(1, 30000)) AS n"
    ).drop("n")
    raw_census = Census(
        null_ids_df.unionByName(census([{}], []).premises), raw_census.activities
    )
    assert [part.premises.count() for part in raw_census.parts()] == [1, 30_000]
    assert_same_rows(
        raw_census.count_joined({"unnamed": "local_id IS NULL"}, {"any": "true"}),
        [(2023, 30_001, 30_000, 1)],
    )


def test_weighting_scales_partition_count_with_row_count(town):
    for weighted_df in (
        town.weighted_activities("id_epigrafe"),
        town.weighted_premises("desc_barrio_local"),
    ):
        assert min(get_shuffle_partition_counts(weighted_df), default=0) > 12
        assert_same_rows(weighted_df.groupBy("year").sum("copies"), [(2023, 6000)])


def get_premises_partition_pairs(df):
    """Return the distinct (premises ID, partition ID) pairs."""
    return (
        materialize(df)
        .selectExpr("local_id", "spark_partition_id() AS task")
        .distinct()
    )


def test_cleaned_rows_are_colocated_by_premises_in_bounded_partitions(town):
    cleaned_df = clean_census(town)
    assert min(get_shuffle_partition_counts(cleaned_df), default=0) > 12
    assert get_premises_partition_pairs(cleaned_df).count() == 2000
    assert (
        get_premises_partition_pairs(
            deduplicate_premises_months(
                repartition_by_premises(materialize(cleaned_df.repartition(5)))
            )
        ).count()
        == 2000
    )


def test_panel_rows_are_colocated_by_premises_in_bounded_partitions(town):
    panel_df = build_panel(town)
    assert min(get_shuffle_partition_counts(panel_df), default=0) > 12
    assert (
        panel_df.count() == 6000
        and get_premises_partition_pairs(panel_df).count() == 2000
    )


@pytest.mark.parametrize("copies", [1, 30_000], ids=["plain", "crowded"])
@pytest.mark.parametrize(
    "rule",
    [
        SectorRule(["BAR"], ["5610"]),
        SectorRule(["CONOCIDO"], []),
        SectorRule([], ["0"]),
    ],
)
def test_panel_parsed_before_join_matches_deduplicated_clean_census(
    census, rule, copies
):
    descriptions = ["bar", "NULO EN ORIGEN", "nulo en origen", None]
    activities = [
        {"id_local": n, "desc_epigrafe": text, "id_epigrafe": "1"}
        for n, text in enumerate(descriptions)
    ]
    raw_census = census(
        [{"id_local": n} for n in (0, 1, 2, 3, 4, 2**46, None)], activities
    )
    raw_census = Census(
        raw_census.premises.selectExpr(
            "*", f"explode(sequence(1, {copies})) AS n"
        ).drop("n"),
        raw_census.activities,
    )
    panel_df = build_panel(raw_census, rule=rule)
    assert bool(get_shuffle_partition_counts(panel_df)) == (copies == 1)
    assert_same_rows(
        panel_df,
        deduplicate_premises_months(clean_census(raw_census, rule=rule)).collect(),
    )


def test_file_and_table_rows_are_colocated_by_premises(town, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ingested_df = town.premises.selectExpr(
        "'a' AS folder",
        "premises_seq AS premises_line",
        "bigint(NULL) AS activity_line",
        "string(local_id) AS local_id",
        *(
            "fecha",
            "year",
            "desc_barrio_local",
            "coordenada_x_local",
            "coordenada_y_local",
        ),
    )
    cleaned_df = materialize(clean_census(town, ingested_df))
    assert (
        cleaned_df.count() == 12_000
        and get_premises_partition_pairs(cleaned_df).count() == 2000
    )


def test_panel_deduplicates_without_window_or_shuffling_date_columns(census):
    # The first two keys collide on the same slot.
    keys = [(1, "202301"), (1 + 2**46, "202301"), (-1, "202606"), (2**63 - 1, "202202")]
    premises = [
        {"id_local": key, "fecha": fecha, "rotulo": sign}
        for sign in (None, "B")
        for key, fecha in keys
    ]
    panel_df = build_panel(census(premises, [{"id_local": 5}]))
    expected = [
        (key, date(int(fecha[:4]), int(fecha[4:]), 1), int(fecha[:4]), fecha)
        for key, fecha in keys
    ]
    assert_same_rows(
        panel_df.filter("rotulo != 'B'").select(
            "local_id", "month", "year", "fecha_apertura"
        ),
        expected,
    )
    plan = get_physical_plan(panel_df)
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert "Window" not in plan and len(shuffle_inputs) == 2
    assert not any(re.search(r"\b(fecha|year)#", columns) for columns in shuffle_inputs)


def test_panel_aggregates_to_one_row_per_venue_and_era_and_explode_restores_months(
    table,
):
    months = Calendar(date(2015, 1, 1), date(2027, 12, 1)).months
    months_by_id = {1: months, 2: months[3::7], 3: months[:1]}
    rows = [
        (key, month, key != 3)
        for key, active_months in months_by_id.items()
        for month in active_months
    ]
    panel_df = table(rows, "local_id bigint, month date, es_hosteleria boolean").select(
        "*",
        *aliased_exprs(
            id_barrio_local="1L", desc_barrio_local="'A'", desc_division="'BARES'"
        ),
        *aliased_exprs(coordenada_x_local="1D", coordenada_y_local="double(NULL)"),
    )
    aggregates_df = aggregate_panel(panel_df)
    totals_df = aggregates_df.selectExpr(
        "count(*)", "sum(panel_rows)", "sum(x_sum)", "sum(x_count)", "sum(y_count)"
    )
    assert_same_rows(totals_df, [(4 + 4 + 1, len(rows), len(rows), len(rows), 0)])
    assert_same_rows(
        explode_months(aggregates_df).select("month"),
        list(zip(months_by_id[1] + months_by_id[2])),
    )


@pytest.mark.parametrize(("glanced", "remembered"), [(1, 1), (100, 3)])
def test_sampled_non_matching_descriptions_skip_search_without_changing_flags(
    census, monkeypatch, glanced, remembered
):
    # The mis-encoded text is synthetic.
    cases = [
        ("farmacia", "1"),
        ("farmacia", "5610"),
        ("b\xc3ar", "1"),
        ("it's ${x}", "1"),
        (None, "1"),
    ]
    cases += [("x" * 300, "1"), ("x" * 300 + "pub", "1")]
    activities = [
        {"id_local": n, "desc_epigrafe": text, "id_epigrafe": code}
        for n, (text, code) in enumerate(cases)
    ]
    raw_census = census([{"id_local": n} for n in range(len(cases))], activities)
    monkeypatch.setattr(cleaning, "GLANCED_ROWS", glanced)
    unrelated_descriptions = cleaning.sample_unrelated_descriptions(
        raw_census.activities
    )
    assert unrelated_descriptions == sorted(
        ["farmacia", "it's ${x}", "DESCONOCIDO"][:remembered]
    )
    panel_df = build_panel(raw_census)
    assert "farmacia" in panel_df._jdf.queryExecution().analyzed().toString()
    assert_same_rows(
        panel_df.filter("es_hosteleria").select("local_id"), [(1,), (2,), (6,)]
    )
    assert_same_rows(
        panel_df, deduplicate_premises_months(clean_census(raw_census)).collect()
    )
