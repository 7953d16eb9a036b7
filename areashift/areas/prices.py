"""Housing prices: the yearly history per district, and the registry's current prices by area name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from areashift.areas.catalogue import merge_by_area_name
from areashift.functions.parsing import nan_to_null
from areashift.functions.sql import exprs_by_name
from areashift.functions.text import normalize_name
from areashift.operators.columns import drop_null_rows
from areashift.operators.imputation import impute_median
from areashift.operators.joins import attach_totals, lookup
from areashift.operators.name_index import Budget
from areashift.operators.name_matching import SIMILARITY_THRESHOLD, best_matches
from areashift.operators.ordering import keep_first, number_rows, top_k
from areashift.operators.percentiles import exact_percentiles
from areashift.runtime import materialize

# A district has few areas, so short signatures are selective enough, and each name generates only a few of them.
DISTRICT_BUDGET = Budget(listed=10, sought=10)


def clean_prices(history: DataFrame) -> DataFrame:
    """Drop the source metadata columns from the district price history and replace NaN with null."""
    numeric_columns = {
        name: nan_to_null(name) for name in ("precio_m2_eur", "pct_cambio_yoy")
    }
    return history.drop("fuente", "fecha_actualizacion").withColumns(numeric_columns)


def get_latest_prices(history: DataFrame) -> DataFrame:
    """Return ``price_m2`` and ``price_change`` from each ``district``'s first row in the table's latest year.

    Districts whose series ends earlier are omitted, so a stale price is never reported as current.
    """
    latest = history.filter(col("anio") == history.selectExpr("max(anio)").scalar())
    return keep_first(
        drop_null_rows(latest, ["distrito"]), ["distrito"], ["seq"]
    ).selectExpr(
        "distrito AS district",
        "precio_m2_eur AS price_m2",
        "pct_cambio_yoy AS price_change",
    )


def with_latest_price(areas: DataFrame, history: DataFrame) -> DataFrame:
    """Add the latest ``price_year``, the district's ``price_m2`` for that year, and an ``imputed`` flag."""
    areas_with_year = attach_totals(
        areas, history.selectExpr("max(anio) AS price_year")
    )
    return _impute_prices(
        lookup(
            areas_with_year,
            get_latest_prices(history).drop("price_change"),
            ["district"],
        )
    )


def with_district_registry_price(areas: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``price_m2`` from the first registry row of the area's ``district``, even if that price is null."""
    district_prices = keep_first(
        _prepare_registry(registry), ["district"], ["registry_seq"]
    )
    return lookup(areas, district_prices.select("district", "price_m2"), ["district"])


def refresh_prices(enriched: DataFrame, registry: DataFrame) -> DataFrame:
    """Overwrite ``price_m2`` with the first registry price matching the area name, ignoring surrounding whitespace.

    Areas without a registry price get the median of the incoming prices and are flagged ``imputed``. They never
    fall back to ``old_price_m2``, so the refresh is idempotent with respect to prices.
    """
    incoming = _prepare_registry(registry).selectExpr(
        "registry_seq AS seq", "registry_name AS area_name", "price_m2"
    )
    return _impute_prices(
        merge_by_area_name(
            enriched.withColumns(exprs_by_name(old_price_m2="price_m2")), incoming
        )
    )


def match_registry(
    areas: DataFrame, registry: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return at most one registry price per area by fuzzy matching names within each district.

    Each registry row with a price is matched to its most similar area. If several rows match the same area,
    the one with the highest similarity is kept, with ties broken by registry order.
    """
    entries = drop_null_rows(_prepare_registry(registry), ["price_m2"])
    entries = entries.withColumn("name", normalize_name("registry_name"))
    catalogue = areas.withColumn("name", normalize_name("area_name")).withColumnRenamed(
        "area_id", "code"
    )
    matches = best_matches(entries, catalogue, ["district"], threshold, DISTRICT_BUDGET)
    matched_entries = lookup(entries, matches, ["district", "name"], how="inner")
    return keep_first(
        matched_entries, ["code"], [desc("similarity"), "registry_seq"]
    ).selectExpr(
        "code AS area_id", "registry_seq", "registry_name", "similarity", "price_m2"
    )


def summarize_prices(history: DataFrame) -> DataFrame:
    """Summarize price level, volatility and yearly changes per district and citywide; rank districts by volatility."""
    levels = "array(struct('district' AS level, distrito), struct('city' AS level, '' AS distrito))"
    prices_by_level = history.selectExpr(
        f"inline({levels})", "precio_m2_eur AS price", "pct_cambio_yoy AS change"
    )
    metrics = {
        "prices": "count(price)",
        "mean_price": "avg(price)",
        "volatility": "stddev_samp(price)",
        "min_change": "min(change)",
        "max_change": "max(change)",
        "mean_change": "avg(change)",
        "rises": "count_if(change > 0)",
        "falls": "count_if(change < 0)",
    }
    group_key = ["level", "distrito"]
    summary = materialize(
        exact_percentiles(
            drop_null_rows(prices_by_level, group_key),
            "change",
            {"median_change": 0.5},
            group_key,
            metrics,
        )
    )
    ranks = number_rows(
        summary.filter("level = 'district' AND volatility IS NOT NULL"),
        [desc(F.round("volatility", 6)), "distrito"],
        position="volatility_rank",
    )
    return summary.join(
        ranks.select(*group_key, "volatility_rank"), group_key, "left"
    ).select(
        *group_key,
        "prices",
        "mean_price",
        "volatility",
        "volatility_rank",
        "min_change",
        "max_change",
        "mean_change",
        "median_change",
        "rises",
        "falls",
    )


def get_top_district_histories(history: DataFrame, k: int = 5) -> DataFrame:
    """Return the full history of the ``k`` most expensive districts in the latest year, with their ``leader_rank``."""
    latest_prices = drop_null_rows(get_latest_prices(history), ["price_m2"])
    top_districts = top_k(
        latest_prices, [desc("price_m2"), "district"], k, position="leader_rank"
    )
    return history.join(
        broadcast(top_districts.selectExpr("district AS distrito", "leader_rank")),
        "distrito",
    ).select("seq", "leader_rank", "distrito", "anio", "precio_m2_eur")


def _prepare_registry(registry: DataFrame) -> DataFrame:
    return registry.withColumn(
        "price_m2", nan_to_null("precio_m2_registradores")
    ).selectExpr(
        "seq AS registry_seq",
        "barrio_nombre AS registry_name",
        "distrito AS district",
        "price_m2",
    )


def _impute_prices(areas: DataFrame) -> DataFrame:
    """Fill null prices with the median, computed over areas rather than districts."""
    return impute_median(
        materialize(areas.withColumns(exprs_by_name(imputed="price_m2 IS NULL"))),
        ["price_m2"],
    )
