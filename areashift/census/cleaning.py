"""Cleaning the census: drop unusable rows, fill gaps, remove duplicates, then parse and flag.

The order matters. Duplicates are recognised after filling but before parsing, so two rows that differ
only in how a coordinate is written both stay.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    when,
    zeroifnull,
)

from areashift.census.activities import HOSPITALITY_RULE, UNKNOWN_CODE, SectorRule
from areashift.census.snapshots import (
    ACTIVITY_COLUMNS,
    JOIN_KEY,
    PREMISES_COLUMNS,
    Census,
)
from areashift.functions.parsing import parse_id, parse_number
from areashift.functions.sql import (
    exprs_by_name,
    format_identifiers,
    literal,
    aliased_exprs,
)
from areashift.functions.text import clean_text
from areashift.operators.columns import (
    all_not_null_expr,
    conform_to_schema,
    drop_null_rows,
    null_count_expr,
    union_all,
)
from areashift.operators.imputation import mode_by_group
from areashift.operators.joins import salted_join, estimate_partitions_and_skew
from areashift.operators.ordering import keep_first
from areashift.runtime import run_concurrently, materialize_as_parquet

COORDINATE_COLUMNS = ["coordenada_x_local", "coordenada_y_local"]
REQUIRED_COLUMNS = ["local_id", "desc_barrio_local", *COORDINATE_COLUMNS]

# What the source writes for a missing activity, and what gaps are filled with.
MISSING_ACTIVITY = "NULO EN ORIGEN"
UNKNOWN_NAME = "DESCONOCIDO"
UNKNOWN_CATEGORY = "DESCONOCIDA"
FALLBACK_POSTCODE = "28000"

# Rows are duplicates if they agree in the key and in these; load times and opening hours do not count.
PREMISES_DEDUP_COLUMNS = [
    name for name in PREMISES_COLUMNS if name not in ("hora_apertura1", "fx_carga_x")
]
ACTIVITY_DEDUP_COLUMNS = [name for name in ACTIVITY_COLUMNS if name != "fx_carga_y"]

# Rows of the loaded tables have no folder and so come before all rows from delivered files.
LOAD_ORDER = ["folder", "premises_seq", "activity_seq"]
DETAIL_COLUMNS = [
    "id_barrio_local",
    "desc_barrio_local",
    "id_distrito_local",
    "desc_distrito_local",
    "fecha_apertura",
    *COORDINATE_COLUMNS,
    "descripcion_actividad",
    "es_hosteleria",
    "desc_division",
    "id_division",
    "id_epigrafe",
    "rotulo",
]
CLEAN_COLUMNS = [*LOAD_ORDER, *reversed(JOIN_KEY), *DETAIL_COLUMNS]

# Tasks are chosen by ``_home``, so that the months of one premises lie together. Being alike, they compress well.
_PARTITION_HASH_EXPR = "hash(local_id) AS _home"
_HASHED_JOIN_KEY = [*JOIN_KEY, "_home"]

# How many activities are looked at for common descriptions, and how many of those, and how long, are remembered.
GLANCED_ROWS = 20_000
MAX_CACHED_DESCRIPTIONS = 1_000
MAX_CACHED_DESCRIPTION_BYTES = 200

_VALID_ROW_CONDITION = f"fecha != '' AND {all_not_null_expr(REQUIRED_COLUMNS)}"


def clean_census(
    census: Census,
    delivered: DataFrame | None = None,
    rule: SectorRule = HOSPITALITY_RULE,
) -> DataFrame:
    """The cleaned join of premises and activities; of duplicates, the first in load order stays.

    Joined rows are duplicates exactly if both of their halves are. Each side is therefore reduced to
    its distinct rows before the join, and copies never multiply. If no key is crowded, one shuffle by key
    serves that, the postcode vote and the join. Otherwise the rows are thinned before they are shuffled, and
    the join is salted.

    ``delivered`` adds joined rows from census files, as ``jobs.loading.load_census`` stores them.
    """
    sides = (
        side.withColumn("nulls", lit(0))
        for side in (filter_valid_premises(census).premises, census.activities)
    )
    return parse_and_flag(_deduplicate_and_join(*sides, delivered), rule).selectExpr(
        *CLEAN_COLUMNS
    )


def clean_and_account(
    census: Census,
    delivered: DataFrame | None = None,
    rule: SectorRule = HOSPITALITY_RULE,
) -> DataFrame:
    """The rows of ``clean_census`` and those that are not ``usable``, each with the joined rows that it stands for.

    These are its ``raw_rows``, which had ``raw_nulls`` null cells; both are null for a row from a file. The figures
    travel through the cleaning's own shuffle, so a report on the input needs no pass of its own.
    """
    premises = census.premises.withColumns(
        exprs_by_name(nulls=null_count_expr(["local_id", *PREMISES_COLUMNS]))
    )
    # A row without an id takes a key that matches nothing, and that keeps such rows apart.
    keyed = premises.withColumns(
        exprs_by_name(
            local_id="nvl(local_id, premises_seq)", fecha="nvl2(local_id, fecha, '')"
        )
    )
    activities = census.activities.withColumns(
        exprs_by_name(nulls=null_count_expr(ACTIVITY_COLUMNS))
    )
    partners = "coalesce(partners, 1)"
    their_nulls = f"coalesce(partner_nulls, {len(ACTIVITY_COLUMNS)})"
    figures = exprs_by_name(
        usable=_VALID_ROW_CONDITION,
        raw_rows=f"copies * {partners}",
        raw_nulls=f"nulls * {partners} + copies * {their_nulls}",
    )
    rows = _deduplicate_and_join(keyed, activities, delivered).withColumns(figures)
    return parse_and_flag(rows, rule).selectExpr(*CLEAN_COLUMNS, *figures)


def impute_postcodes(census: Census) -> DataFrame:
    """The usable joined rows, repeats included, with filled postcodes and whether each was ``imputed``."""
    census = filter_valid_premises(census)
    rows = census.joined().withColumns(exprs_by_name(imputed="cod_postal IS NULL"))
    return fill_postcode(
        rows, compute_postcode_modes(census.weighted_premises("cod_postal"))
    )


def filter_valid_premises(census: Census) -> Census:
    """The census without the premises rows that lack an id, an area name or a coordinate."""
    return Census(drop_null_rows(census.premises, REQUIRED_COLUMNS), census.activities)


def compute_postcode_modes(weighted: DataFrame) -> DataFrame:
    """Each year's most frequent postcode, where a row counts ``copies`` times."""
    usual = mode_by_group(weighted, "cod_postal", by=["year"], weight="copies")
    return usual.withColumnRenamed("cod_postal", "usual_postcode")


def fill_postcode(rows: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Fill null postcodes from ``usual_postcodes``, which has at most one row per year of the calendar."""
    filled = f"coalesce(cod_postal, usual_postcode, {literal(FALLBACK_POSTCODE)})"
    with_usual = rows.join(broadcast(postcodes), "year", "left")
    return with_usual.withColumns(exprs_by_name(cod_postal=filled)).drop(
        "usual_postcode"
    )


def fill_business_name(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        exprs_by_name(rotulo=f"coalesce(rotulo, {literal(UNKNOWN_NAME)})")
    )


def fill_activity(rows: DataFrame) -> DataFrame:
    """Give missing activity columns their placeholders; a missing opening date becomes the month."""
    description = f"nullif(descripcion_actividad, {literal(MISSING_ACTIVITY)})"
    return _with_placeholders(
        rows.withColumns(exprs_by_name(descripcion_actividad=description))
    )


def fill_unmatched(rows: DataFrame, rule: SectorRule = HOSPITALITY_RULE) -> DataFrame:
    """After a left join with filled and flagged activities, give the premises without one the placeholders' flag."""
    unknown = rows.withColumns(
        exprs_by_name(_description=literal(UNKNOWN_NAME), _code=literal(UNKNOWN_CODE))
    )
    flagged = unknown.withColumn(
        "es_hosteleria",
        coalesce("es_hosteleria", rule.matches("_description", "_code")),
    )
    return _with_placeholders(flagged.drop("_description", "_code"))


def parse_and_flag(rows: DataFrame, rule: SectorRule = HOSPITALITY_RULE) -> DataFrame:
    """Turn null area and district ids into 0, parse coordinates, tidy text and flag the trade."""
    return flag_sector(parse_premises(rows), rule)


def parse_premises(rows: DataFrame) -> DataFrame:
    """The half of ``parse_and_flag`` that reads the columns of premises."""
    return rows.withColumns(
        {
            **{
                name: zeroifnull(name)
                for name in ("id_distrito_local", "id_barrio_local")
            },
            **{
                name: parse_number(name, decimal_comma=True)
                for name in COORDINATE_COLUMNS
            },
            "rotulo": clean_text("rotulo"),
        }
    )


def flag_sector(
    rows: DataFrame, rule: SectorRule = HOSPITALITY_RULE, unrelated: Sequence[str] = ()
) -> DataFrame:
    """The half of ``parse_and_flag`` that reads the columns of activities.

    Rows with one of the rule's ``unrelated_descriptions`` are judged by their code, without a search for keywords.
    """
    searched = "descripcion_actividad"
    texts = {searched: clean_text(searched)}
    if unrelated:
        texts["_searched"] = clean_text(
            when(~col(searched).isin(*unrelated), col(searched))
        )
        searched = "_searched"
    return (
        rows.withColumns(texts)
        .withColumn("es_hosteleria", rule.matches(searched, "id_epigrafe"))
        .drop("_searched")
    )


def sample_unrelated_descriptions(
    activities: DataFrame, rule: SectorRule = HOSPITALITY_RULE
) -> list[str]:
    """Common descriptions, filled but not tidied, that have no keyword of the rule.

    They come from the first rows only. That decides how much searching ``flag_trade`` saves, never what it flags.
    """
    text = "descripcion_actividad"
    short = f"if(octet_length({text}) <= {MAX_CACHED_DESCRIPTION_BYTES}, try_validate_utf8({text}), NULL)"
    rows = fill_activity(activities).withColumns(
        exprs_by_name(_text=short, id_epigrafe="string(NULL)")
    )
    seen = flag_sector(rows, rule).select("_text", "es_hosteleria").take(GLANCED_ROWS)
    counts = Counter(
        description
        for description, flagged in seen
        if description is not None and not flagged
    )
    return sorted(
        description for description, _ in counts.most_common(MAX_CACHED_DESCRIPTIONS)
    )


def _with_placeholders(rows: DataFrame) -> DataFrame:
    categories = ("id_seccion", "desc_seccion", "id_division", "desc_division")
    return rows.withColumns(
        exprs_by_name(
            **{
                name: f"coalesce({name}, {literal(UNKNOWN_CATEGORY)})"
                for name in categories
            },
            descripcion_actividad=f"coalesce(descripcion_actividad, {literal(UNKNOWN_NAME)})",
            id_epigrafe=f"coalesce(id_epigrafe, {literal(UNKNOWN_CODE)})",
            fecha_apertura="coalesce(fecha_apertura, fecha)",
        )
    )


def _deduplicate_and_join(
    premises: DataFrame, activities: DataFrame, delivered: DataFrame | None
) -> DataFrame:
    """The filled, distinct joined rows. Their halves stand for ``copies`` and ``partners``, whose ``nulls`` add up."""
    premises = _with_unit_count(
        fill_business_name(premises), PREMISES_DEDUP_COLUMNS, "premises_seq"
    )
    activities = _with_unit_count(
        fill_activity(activities), ACTIVITY_DEDUP_COLUMNS, "activity_seq"
    )
    tasks, crowded = estimate_partitions_and_skew(
        _HASHED_JOIN_KEY, premises, activities
    )
    if crowded is None:
        premises, activities = premises.repartitionById(
            tasks, "_home"
        ), activities.repartitionById(tasks, "_home")
    else:
        premises, activities = run_concurrently(
            premises.sparkSession,
            lambda: materialize_as_parquet(
                _deduplicate_side(premises, PREMISES_DEDUP_COLUMNS, "premises_seq")
            ),
            lambda: materialize_as_parquet(
                _deduplicate_side(activities, ACTIVITY_DEDUP_COLUMNS, "activity_seq")
            ),
        )
    voters = _count_postcodes(premises, activities)
    if delivered is not None:
        delivered = _prepare_ingested_rows(delivered)
        voters = union_all(
            [voters, delivered.selectExpr("year", "cod_postal", "1L AS copies")]
        )
    postcodes = compute_postcode_modes(voters)

    premises = _deduplicate_side(
        fill_postcode(premises, postcodes), PREMISES_DEDUP_COLUMNS, "premises_seq"
    )
    activities = _deduplicate_side(activities, ACTIVITY_DEDUP_COLUMNS, "activity_seq")
    activities = activities.withColumnsRenamed(
        {"copies": "partners", "nulls": "partner_nulls"}
    )
    rows = fill_activity(
        salted_join(premises, activities, _HASHED_JOIN_KEY, crowded, "left")
    ).drop("_home")
    rows = rows.withColumns(exprs_by_name(folder="string(NULL)"))
    if delivered is None:
        return rows
    both = union_all(
        [rows, fill_activity(fill_business_name(fill_postcode(delivered, postcodes)))]
    )
    if crowded is None and estimate_partitions_and_skew(JOIN_KEY, delivered)[1] is None:
        both = both.repartition(tasks, "local_id")
    return keep_first(
        both, [*JOIN_KEY, *PREMISES_DEDUP_COLUMNS, *ACTIVITY_DEDUP_COLUMNS], LOAD_ORDER
    )


def _with_unit_count(side: DataFrame, identity: list[str], seq: str) -> DataFrame:
    return drop_null_rows(side, JOIN_KEY).selectExpr(
        *JOIN_KEY, _PARTITION_HASH_EXPR, *identity, seq, "1L AS copies", "nulls"
    )


def _deduplicate_side(side: DataFrame, identity: list[str], seq: str) -> DataFrame:
    """As one struct the many texts are hashed and compared in one piece, which is much faster."""
    totals = aliased_exprs(
        **{seq: f"min({seq})"}, copies="sum(copies)", nulls="sum(nulls)"
    )
    firsts = side.groupBy(*_HASHED_JOIN_KEY, struct(*identity).alias("_equal")).agg(
        *totals
    )
    return firsts.selectExpr("* EXCEPT (_equal)", "_equal.*")


def _count_postcodes(premises: DataFrame, activities: DataFrame) -> DataFrame:
    """The usable joined rows per year and postcode, from both sides' rows and their ``copies``.

    The vote shares each side's shuffle with the join only while both need the same rows and columns. So it makes
    the copies depend on every column, and the postcode on its count, which keeps filters above.
    """
    premises, activities = (
        side.withColumns(
            exprs_by_name(
                copies=f"if((hash({format_identifiers(side.columns)}) | 1) != 0, copies, 0)"
            )
        )
        for side in (premises, activities)
    )
    partners = (
        activities.groupBy(*_HASHED_JOIN_KEY)
        .agg(*aliased_exprs(partners="sum(copies)"))
        .hint("merge")
    )
    votes = premises.join(partners, _HASHED_JOIN_KEY, "left").groupBy(
        "year", "cod_postal"
    )
    counted = votes.agg(
        *aliased_exprs(
            copies=f"sum(if({_VALID_ROW_CONDITION}, copies * coalesce(partners, 1), 0))"
        )
    )
    return counted.selectExpr(
        "year", "if(copies > 0, cod_postal, NULL) AS cod_postal", "copies"
    )


def _prepare_ingested_rows(delivered: DataFrame) -> DataFrame:
    """File rows in the shape of the loaded tables: line numbers give the order, and ids are numbers."""
    renamed = delivered.withColumnsRenamed(
        {"premises_line": "premises_seq", "activity_line": "activity_seq"}
    )
    rows = conform_to_schema(
        renamed,
        dict.fromkeys(
            [*LOAD_ORDER, *JOIN_KEY, *PREMISES_DEDUP_COLUMNS, *ACTIVITY_DEDUP_COLUMNS],
            "string",
        ),
    )
    ids = ("local_id", "id_distrito_local", "id_barrio_local")
    return drop_null_rows(rows, REQUIRED_COLUMNS).withColumns(
        {name: parse_id(name) for name in ids}
    )
