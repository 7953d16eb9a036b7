"""Build the crosswalk from census area ids to catalogue codes. The area name is the only shared join key."""

from pyspark.sql import DataFrame

from areashift.functions.sql import literal, aliased_exprs
from areashift.functions.text import normalize_name
from areashift.operators.columns import drop_null_rows, union_all
from areashift.operators.joins import attach_totals, lookup
from areashift.operators.name_matching import (
    SIMILARITY_THRESHOLD,
    best_matches,
    keep_best_match,
    top_k_matches,
    nearest_matches,
)
from areashift.runtime import materialize, materialize_as_parquet

NAME_VARIANT_KEY = ["id_barrio_local", "desc_barrio_local"]


def fuzzy_match_names(
    df: DataFrame, catalogue: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Match each distinct ``desc_barrio_local`` to the most similar catalogue name, dropping unmatched names."""
    name_variants = df.select("desc_barrio_local").distinct()
    names = materialize(
        name_variants.withColumn("name", normalize_name("desc_barrio_local"))
    )
    candidates = catalogue.withColumn("name", normalize_name("nombre")).selectExpr(
        "name", "cod_bar AS code"
    )
    return lookup(
        names,
        best_matches(names, candidates, threshold=threshold),
        ["name"],
        how="inner",
    ).selectExpr(
        "desc_barrio_local",
        "code AS cod_bar",
        "matched_name",
        "bround(similarity, 3) AS similarity",
    )


def compute_match_margins(
    df: DataFrame, catalogue: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return the top two catalogue matches and their similarity ``margin`` per matched census id and name variant.

    The runner-up and margin are null unless a second name passes the threshold. Candidates are deduplicated by name.
    """
    name_variants = materialize(
        df.select(*NAME_VARIANT_KEY)
        .distinct()
        .withColumn("name", normalize_name("desc_barrio_local"))
    )
    valid_entries = drop_null_rows(
        catalogue.withColumn("name", normalize_name("nombre")), ["name", "cod_bar"]
    )
    candidates = materialize(
        valid_entries.groupBy("name").agg(*aliased_exprs(code="max(cod_bar)"))
    )
    names = materialize(
        drop_null_rows(name_variants, ["name"]).select("name").distinct()
    )
    best_expr, runner_up_expr = (
        f"max(if(position = {rank}, struct(code, matched_name, similarity), NULL))"
        for rank in (1, 2)
    )
    top_matches = (
        top_k_matches(names, candidates, 2, threshold=threshold)
        .groupBy("name")
        .agg(*aliased_exprs(best=best_expr, rival=runner_up_expr))
    )
    return lookup(name_variants, top_matches, ["name"], how="inner").selectExpr(
        *NAME_VARIANT_KEY,
        "best.code AS cod_bar",
        "best.matched_name AS matched_name",
        "best.similarity AS similarity",
        "rival.code AS rival_code",
        "rival.matched_name AS rival_name",
        "best.similarity - rival.similarity AS margin",
    )


def match_area_names(panel: DataFrame, name_matches: DataFrame) -> DataFrame:
    """Inner join the distinct area ids and names of the panel, or its aggregates, to ``fuzzy_match_names`` output."""
    name_variants = panel.select(*NAME_VARIANT_KEY).distinct()
    return lookup(name_variants, name_matches, ["desc_barrio_local"], how="inner")


def build_crosswalk(matches: DataFrame, manual_mappings: DataFrame) -> DataFrame:
    """Map each census id to its highest fuzzy-matched code, falling back to the manual mapping."""
    candidates = union_all(
        [
            matches.selectExpr("id_barrio_local", "cod_bar AS matched"),
            manual_mappings.selectExpr("id_barrio_local", "cod_bar AS manual"),
        ]
    )
    return candidates.groupBy("id_barrio_local").agg(
        *aliased_exprs(
            cod_bar="coalesce(max(matched), max(manual))",
            origin="nvl2(max(matched), 'fuzzy', 'manual')",
        )
    )


def find_ambiguous_ids(matches: DataFrame) -> DataFrame:
    """Return the census ids whose name variants matched more than one code."""
    code_counts = matches.groupBy("id_barrio_local").agg(
        *aliased_exprs(
            codes="count(DISTINCT cod_bar)",
            lowest_code="min(cod_bar)",
            chosen_code="max(cod_bar)",
        )
    )
    return code_counts.filter("codes > 1")


def aggregate_name_variants(panel: DataFrame) -> DataFrame:
    """Compute the row count, venue row count and month range per census area id, name variant and district."""
    month_range_exprs = {"first_month": "min(month)", "last_month": "max(month)"}
    return panel.groupBy(*NAME_VARIANT_KEY, "id_distrito_local").agg(
        *aliased_exprs(
            panel_rows="count(*)",
            venue_rows="count_if(es_hosteleria)",
            **month_range_exprs,
        )
    )


def find_unmatched_names(
    variant_counts: DataFrame,
    matches: DataFrame,
    crosswalk: DataFrame,
    catalogue: DataFrame,
) -> DataFrame:
    """Return unmatched name variants with their id's mapping status and the closest name in their districts."""
    unmatched = variant_counts.join(matches, NAME_VARIANT_KEY, "left_anti")
    candidates = drop_null_rows(catalogue, ["cod_bar", "nombre"]).select(
        *aliased_exprs(id_distrito_local="coddis", code="cod_bar"),
        normalize_name("nombre").alias("name"),
    )
    unmatched_names = unmatched.withColumn("name", normalize_name("desc_barrio_local"))
    closest_matches = nearest_matches(
        unmatched_names, candidates, ["id_distrito_local"]
    )
    suggestions = keep_best_match(
        lookup(
            unmatched_names, closest_matches, ["id_distrito_local", "name"], "inner"
        ),
        NAME_VARIANT_KEY,
    ).selectExpr(
        *NAME_VARIANT_KEY,
        "code AS suggested_code",
        "matched_name AS suggested_name",
        "similarity",
    )
    sum_exprs = {name: f"sum({name})" for name in ("panel_rows", "venue_rows")}
    totals = unmatched.groupBy(*NAME_VARIANT_KEY).agg(
        *aliased_exprs(
            **sum_exprs, first_month="min(first_month)", last_month="max(last_month)"
        )
    )
    status_expr = "CASE WHEN cod_bar IS NULL THEN 'unmapped' WHEN origin = 'manual' THEN 'manual' ELSE 'other_spelling' END"
    mapped = lookup(totals, crosswalk, ["id_barrio_local"]).selectExpr(
        "* EXCEPT (origin)", f"{status_expr} AS status"
    )
    return mapped.join(suggestions, NAME_VARIANT_KEY, "left")


def map_to_areas(
    totals: DataFrame,
    crosswalk: DataFrame,
    census_id_col: str = "id_barrio_local",
    how: str = "inner",
) -> DataFrame:
    """Add the catalogue ``area_id`` to totals keyed by census id. An inner join drops unmapped ids."""
    id_mapping = crosswalk.select(
        *aliased_exprs(**{census_id_col: "id_barrio_local"}, area_id="cod_bar")
    )
    return lookup(totals, id_mapping, [census_id_col], how)


def materialize_by_area(panel_aggregates: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Map aggregates to areas and materialize them for reuse. Repartitioning by area helps partial aggregation."""
    return materialize_as_parquet(
        map_to_areas(panel_aggregates, crosswalk)
        .drop(*NAME_VARIANT_KEY)
        .repartition("area_id")
    )


def compute_mapping_coverage(
    source: str, row_counts: DataFrame, crosswalk: DataFrame, areas: DataFrame
) -> DataFrame:
    """Summarize a source's mapping coverage in one row. ``row_counts`` has a ``count`` per ``id_barrio_local``."""
    mapped = map_to_areas(row_counts, crosswalk, how="left")
    coverage = lookup(
        mapped, areas.selectExpr("area_id", "true AS listed"), ["area_id"]
    ).selectExpr(
        f"{literal(source)} AS source",
        "coalesce(sum(count), 0) AS total_rows",
        "coalesce(sum(nvl2(area_id, count, 0)), 0) AS mapped_rows",
        "coalesce(sum(nvl2(area_id, 0, count)), 0) AS unmapped_rows",
        "count(DISTINCT nvl2(area_id, NULL, id_barrio_local)) AS unmapped_ids",
        "count(DISTINCT if(listed, area_id, NULL)) AS areas_reached",
    )
    expected = areas.selectExpr("count(*) AS areas_expected")
    return attach_totals(coverage, expected).selectExpr(
        "*", "areas_reached = areas_expected AS complete"
    )
