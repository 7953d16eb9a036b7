"""Publish the saved model's rankings and a full report for each area."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from areashift.areas import history
from areashift.areas.catalogue import list_areas
from areashift.areas.prices import match_registry
from areashift.jobs import modelling
from areashift.jobs.lineage import Lineage
from areashift.ml.scaling import fill_missing_features
from areashift.ml.segmentation import find_similar_areas
from areashift.operators.joins import lookup
from areashift.operators.ordering import collect_ranked_lists
from areashift.periods import STUDY_CALENDAR, Calendar
from areashift.reports import attributions, rankings
from areashift.runtime import run_concurrently, map_concurrently, materialize
from areashift.sources.tables import RawTables
from areashift.sources.warehouse import Warehouse


def export_rankings(
    scored_df: DataFrame, warehouse: Warehouse, prefix: str, search: str
) -> DataFrame:
    """Export each of the ``ranking_views`` as ``<prefix>_<view>`` and return them all as one DataFrame."""
    views_df = materialize(rankings.ranking_views(scored_df, search))

    def export_view(view: str) -> None:
        ranking_df = views_df.filter(col("view") == view).orderBy("position")
        warehouse.export(
            f"{prefix}_{view}", ranking_df.select("area_name", "risk_band", "percent")
        )

    map_concurrently(warehouse.spark, export_view, rankings.VIEWS)
    return views_df


def publish_area_reports(
    raw: RawTables,
    warehouse: Warehouse,
    search: str,
    calendar: Calendar = STUDY_CALENDAR,
) -> DataFrame:
    """Write each area's risk, scorecard, top feature contributions, registry price and similar areas.

    All results come from the same model version. Also exports the ranking views and the areas that have a price,
    and reports each view's size, mean and top-ranked area.
    """
    lineage = Lineage(raw, warehouse, calendar)
    provenance = lineage.provenance("area_reports")
    enriched_df = lineage.read("enriched_gold")
    model = modelling.load_model(warehouse)
    predictions_df, contributions_df, prices_df, neighbours_df = run_concurrently(
        raw.spark,
        lambda: materialize(modelling.store_predictions(model, warehouse)),
        lambda: attributions.select_top_contributions(
            modelling.explain_model(model, warehouse)
        ),
        lambda: _get_registry_prices(raw),
        lambda: find_similar_areas(
            fill_missing_features(enriched_df, model.features), model.features
        ),
    )
    scored_df = enriched_df.join(predictions_df.drop("area_name"), "area_id")
    risks_df = lookup(
        neighbours_df,
        predictions_df.selectExpr("area_id AS neighbour_id", "probability"),
        ["neighbour_id"],
    )
    similar_df = collect_ranked_lists(
        risks_df,
        "area_id",
        similar_ids="neighbour_id",
        similar_probabilities="probability",
    )
    scorecards_df = rankings.scorecards(scored_df).drop(
        "area_name", "probability", "risk_band"
    )
    reports_df = scored_df.selectExpr(
        *predictions_df.drop("prediction").columns,
        f"position <= {rankings.VIEW_LENGTH} AS in_highest",
        f"position > {predictions_df.count() - rankings.VIEW_LENGTH} AS in_lowest",
        "latitude",
        "longitude",
    )
    for section_df in (scorecards_df, contributions_df, prices_df, similar_df):
        reports_df = reports_df.join(section_df, "area_id", "left")

    written_df, views_df = run_concurrently(
        raw.spark,
        lambda: warehouse.write("area_reports", reports_df, provenance=provenance),
        lambda: export_rankings(predictions_df, warehouse, "trained_ranking", search),
    )
    stat_cols = ["view_areas", "view_mean", "view_leader"]
    stats_by_view = {
        view: values
        for view, *values in views_df.select("view", *stat_cols).distinct().collect()
    }
    summaries = {
        view: dict(zip(stat_cols, stats_by_view.get(view, (0, None, None))))
        for view in rankings.VIEWS
    }
    warehouse.report("trained_ranking", **summaries)
    priced_df = written_df.filter("registry_price IS NOT NULL")
    warehouse.export(
        "trained_risk_and_price",
        priced_df.select("area_name", "probability", "registry_price"),
    )
    return written_df


def _get_registry_prices(raw: RawTables) -> DataFrame:
    areas_df = list_areas(raw["area_catalogue"])
    matches_df = materialize(match_registry(areas_df, raw["registry_prices"]))
    observations_df = history.get_price_observations(
        matches_df, areas_df, raw["registry_price_history"]
    )
    price_changes_df = history.with_price_change(matches_df, observations_df)
    return price_changes_df.selectExpr(
        "area_id", "price_m2 AS registry_price", "price_change AS price_change_3y"
    )
