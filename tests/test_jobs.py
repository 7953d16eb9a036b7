"""End-to-end tests for jobs: backtests, reports, exports and the CLI."""

import shutil
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from areashift import cli
from areashift.areas.income import MEAN_INDICATOR
from areashift.ml.backtest import backtest, features_as_of
from areashift.periods import Calendar
from areashift.plans.registry import QUERIES
from areashift.plans.study import Study
from areashift.sources.tables import RawTables, write_table
from tests import brute_force
from tests.expected import (
    assert_same_rows,
    assert_same_table,
    get_physical_plan,
    read_csv,
)
from tests.made_up import FAST_RECIPE


def list_data_files(warehouse, table_name):
    folders = warehouse.history(table_name).folders().values()
    return sorted(path for folder in folders for path in Path(folder).glob("part-*"))


def test_backtest_does_not_leak_future_data(spark, sample, tmp_path):
    cutoff_filters = {
        "premises": pc.field("fx_carga")
        < pa.scalar(date(2025, 7, 1)).cast("timestamp[us]"),
        "activities": pc.field("fx_carga")
        < pa.scalar(date(2025, 7, 1)).cast("timestamp[us]"),
        "district_prices": pc.field("fecha_actualizacion") <= "2025-06-30",
        "income_indicators": pc.field("periodo") <= 2023,
    }
    for name in [
        *cutoff_filters,
        "area_catalogue",
        "manual_crosswalk",
        "area_coordinates",
        "metro_stations",
    ]:
        arrow_table = pq.read_table(f"{sample.folder}/{name}.parquet")
        if name in cutoff_filters:
            arrow_table = arrow_table.filter(
                cutoff_filters[name] | cutoff_filters[name].is_null()
            )
        pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
    full_df, cutoff_df = (
        backtest(RawTables(spark, str(folder)), recipe=FAST_RECIPE)
        for folder in (sample.folder, tmp_path)
    )
    assert_same_rows(
        full_df.select("area_id", "probability"),
        cutoff_df.select("area_id", "probability").collect(),
    )

    labeled_pdf = full_df.where("gentrified IS NOT NULL").toArrow().to_pandas()
    assert labeled_pdf.precision.to_numpy() == pytest.approx(
        labeled_pdf.gentrified[labeled_pdf.flagged].mean()
    )
    assert labeled_pdf.base_rate.to_numpy() == pytest.approx(
        labeled_pdf.gentrified.mean()
    )
    assert labeled_pdf.auc.to_numpy() == pytest.approx(
        brute_force.auc(labeled_pdf.gentrified, labeled_pdf.probability)
    )
    assert (labeled_pdf.venues_after > labeled_pdf.venues_before)[
        labeled_pdf.gentrified
    ].all()


def test_backtest_features_reuse_materialized_area_aggregates(
    spark, odd_dir, monkeypatch
):
    plans = []

    def features_as_of_spy(raw_tables, areas_df, area_aggregates_df, calendar):
        plans.append(get_physical_plan(area_aggregates_df))
        return features_as_of(raw_tables, areas_df, area_aggregates_df, calendar)

    monkeypatch.setattr("areashift.ml.backtest.features_as_of", features_as_of_spy)
    assert not backtest(RawTables(spark, odd_dir), recipe=FAST_RECIPE).isEmpty()
    assert len(plans) == 1 and "Join" not in plans[0]


def test_rankings_are_exported_in_order(sample):
    ranking_df = sample.run("rank_areas").where("view = 'lowest'").orderBy("position")
    export_df = read_csv(sample.warehouse, "exports/ranking_lowest.csv")
    assert export_df.columns == ["area_name", "risk_band", "percent"]
    assert [row.area_name for row in export_df.collect()] == [
        row.area_name for row in ranking_df.collect()
    ]


@pytest.mark.parametrize(
    ("query", "export", "columns"),
    [
        (
            "attribution_summary",
            "attribution_summary",
            ["feature", "position", "importance"],
        ),
        (
            "top_reasons",
            "predictions_with_reasons",
            ["area_id", "probability", "reason_1", "reason_3"],
        ),
        (
            "district_validation",
            "district_validation",
            ["district", "mean_probability", "price_change"],
        ),
    ],
)
def test_results_are_exported(sample, query, export, columns):
    result_df = sample.run(query).select(*columns)
    export_df = read_csv(sample.warehouse, f"exports/{export}.csv")
    assert_same_rows(
        export_df.select(
            *(export_df[name].cast(dtype) for name, dtype in result_df.dtypes)
        ),
        result_df.collect(),
    )


def test_priced_and_unpriced_areas_are_reported(sample):
    priced_count = sample.run("validate_against_prices").first().areas
    assert (
        read_csv(sample.warehouse, "exports/risk_and_price.csv")
        .dropna(subset="price_m2")
        .count()
        == priced_count
    )
    matched_ids = {row.area_id for row in sample.run("match_registry_names").collect()}
    report_df = read_csv(sample.warehouse, "reports/areas_without_registry_price.csv")
    unmatched_ids = {int(row.area_id) for row in report_df.collect()}
    assert (
        unmatched_ids
        and unmatched_ids
        == set(sample.expected_by_area("listed_areas").area_id) - matched_ids
    )


def test_features_as_of_exclude_prices_published_later_in_cutoff_year(spark, sample):
    study = Study(spark, sample.folder, sample.warehouse.root)
    features_df = features_as_of(
        study.raw,
        study.areas,
        study.area_tallies,
        Calendar(date(2022, 2, 1), date(2025, 3, 1)),
    )
    future_df = (
        study.raw["district_prices"]
        .where("anio >= 2025")
        .selectExpr("distrito", "precio_m2_eur")
    )
    prior_df = (
        study.raw["district_prices"]
        .where("anio = 2024")
        .selectExpr("distrito", "precio_m2_eur")
    )
    used_prices = set(features_df.select("district", "price_m2").collect())
    assert used_prices & set(prior_df.collect()) and not used_prices & set(
        future_df.subtract(prior_df).collect()
    )


def test_command_line(spark, odd, tmp_path, capsys):
    output_path = str(tmp_path / "leaders.parquet")
    assert (
        cli.main(
            [
                "query",
                "price_leader_histories",
                "--data",
                odd.folder,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_same_table(
        spark.read.parquet(output_path), odd.sql.table("price_leader_histories")
    )
    assert (
        cli.main(["run", "--data", str(tmp_path), "--warehouse", str(tmp_path / "w")])
        == 1
    )
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
