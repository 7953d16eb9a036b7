"""Build the panel, with one row per premises and month, and compute its month-over-month changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areashift.census.activities import HOSPITALITY_RULE, SectorRule
from areashift.census.cleaning import (
    DETAIL_COLUMNS,
    LOAD_ORDER,
    clean_census,
    fill_activity,
    fill_business_name,
    fill_unmatched,
    flag_sector,
    parse_premises,
    sample_unrelated_descriptions,
    filter_valid_premises,
)
from areashift.census.snapshots import JOIN_KEY, Census
from areashift.functions.parsing import parse_month
from areashift.functions.sql import exprs_by_name, aliased_exprs
from areashift.operators.columns import union_all
from areashift.operators.joins import estimate_partitions_and_skew
from areashift.operators.ordering import keep_first, keep_min_by
from areashift.runtime import run_concurrently, materialize, small_table

JUMP_THRESHOLD_PCT = 20
_MONTHS_PER_BITMASK = 64

# Spark sorts fastest on a high-cardinality numeric leading key. The id is also in the key, so collisions are safe.
# The month code can be recovered from the packed key and the id, so ``fecha`` and ``year`` need not be shuffled.
_PACKED_KEY_EXPR = "shiftleft(local_id, 18) ^ int(fecha)"
_UNPACK_MONTH_EXPR = "int(_slot ^ shiftleft(local_id, 18))"


def deduplicate_premises_months(cleaned: DataFrame) -> DataFrame:
    """Keep the first cleaned row of each premises and month.

    Deduplication runs before any sector filter: a premises listed first as a pharmacy and then as a
    bar is not a venue that month, and a later correction never overwrites a valid row.
    """
    return _select_panel_columns(
        keep_first(cleaned, ["local_id", "fecha"], LOAD_ORDER), parse_month("fecha")
    )


def repartition_by_premises(cleaned: DataFrame) -> DataFrame:
    """Repartition stored rows into bounded-size partitions, co-locating each premises' months for better compression.

    Skewed input is returned unchanged, so that ``deduplicate_premises_months`` can pre-aggregate before its shuffle.
    """
    num_partitions, skewed_keys = estimate_partitions_and_skew(["local_id"], cleaned)
    return (
        cleaned.repartition(num_partitions, "local_id")
        if skewed_keys is None
        else cleaned
    )


def join_first_rows(
    census: Census,
    rule: SectorRule = HOSPITALITY_RULE,
    num_partitions: int | None = None,
    unrelated_descriptions: Sequence[str] = (),
) -> DataFrame:
    """Return the cleaned rows that ``deduplicate_premises_months`` would keep, without computing the full join.

    A key's first joined row pairs its first valid premises row with its first activity, so both sides are reduced
    to one row per key and joined one-to-one. They are parsed first, since numbers and flags are cheaper to shuffle
    than strings. ``unrelated_descriptions`` is passed to ``flag_sector``.

    Without ``num_partitions``, each side is pre-aggregated before the shuffle, which tolerates any number of duplicates.
    With it, all months of a premises share a partition, so later aggregations by area benefit from map-side combining.
    """
    key_exprs = (
        exprs_by_name(_slot=_PACKED_KEY_EXPR)
        if num_partitions is None
        else exprs_by_name(_slot=_PACKED_KEY_EXPR, _home="hash(local_id)")
    )
    join_key = [*key_exprs, "local_id"]

    def keep_first_per_key(side: DataFrame, seq_col: str) -> DataFrame:
        keyed = side.withColumns(key_exprs).drop("fecha", "year")
        return keep_min_by(
            (
                keyed
                if num_partitions is None
                else keyed.repartitionById(num_partitions, "_home")
            ),
            join_key,
            seq_col,
        )

    premises = keep_first_per_key(
        parse_premises(fill_business_name(filter_valid_premises(census).premises)),
        "premises_seq",
    )
    activities = keep_first_per_key(
        flag_sector(fill_activity(census.activities), rule, unrelated_descriptions),
        "activity_seq",
    )
    # Both sides are already partitioned and sorted by the join key, so the sort-merge join needs no further exchange.
    joined = premises.join(activities.hint("merge"), join_key, "left")
    period_columns = aliased_exprs(
        fecha=f"string({_UNPACK_MONTH_EXPR})", year=f"int({_UNPACK_MONTH_EXPR} div 100)"
    )
    with_period = joined.select(
        "local_id", *period_columns, *joined.drop(*join_key).columns
    )
    return fill_unmatched(with_period, rule)


def build_panel(
    census: Census,
    delivered: DataFrame | None = None,
    rule: SectorRule = HOSPITALITY_RULE,
) -> DataFrame:
    """Build the panel from the raw census and any ``delivered`` file rows, using a fast path if none are given."""
    if delivered is None:
        (num_partitions, skewed_keys), unrelated_descriptions = run_concurrently(
            census.premises.sparkSession,
            lambda: estimate_partitions_and_skew(
                JOIN_KEY, census.premises, census.activities
            ),
            lambda: sample_unrelated_descriptions(census.activities, rule),
        )
        joined = join_first_rows(
            census,
            rule,
            num_partitions if skewed_keys is None else None,
            unrelated_descriptions,
        )
        return _select_panel_columns(
            joined, F.expr("make_date(year, int(fecha) % 100, 1)")
        )
    return deduplicate_premises_months(clean_census(census, delivered, rule))


def aggregate_panel(panel: DataFrame) -> DataFrame:
    """Compute, in one pass over the panel, the aggregates needed by the crosswalk and the area features.

    Non-venues are grouped by census area id and name variant. Venues are also grouped by premises, ``desc_division``
    and ``era`` (a 64-month bucket), with their ``months`` encoded as a bitmask; see ``explode_months``.
    Each row has the number of ``panel_rows`` and the sum and count of the non-null values of each coordinate.
    """
    month_index = "12 * year(month) + month(month) - 1"
    venue_exprs = {
        "local_id": "local_id",
        "desc_division": "desc_division",
        "_month": month_index,
    }
    masked = panel.withColumns(
        exprs_by_name(
            **{
                name: f"if(es_hosteleria, {expr}, NULL)"
                for name, expr in venue_exprs.items()
            }
        )
    )
    month_bucket = aliased_exprs(era=f"int(_month div {_MONTHS_PER_BITMASK})")
    grouped = masked.groupBy(
        "id_barrio_local",
        "desc_barrio_local",
        "es_hosteleria",
        "local_id",
        "desc_division",
        *month_bucket,
    )
    return grouped.agg(
        *aliased_exprs(
            months=f"bit_or(shiftleft(1L, _month % {_MONTHS_PER_BITMASK}))",
            panel_rows="count(*)",
            x_sum="sum(coordenada_x_local)",
            x_count="count(coordenada_x_local)",
            y_sum="sum(coordenada_y_local)",
            y_count="count(coordenada_y_local)",
        )
    ).drop("local_id")


def explode_months(df: DataFrame) -> DataFrame:
    """Explode the ``era`` and ``months`` bitmask from ``aggregate_panel`` into one row per ``month``."""
    return (
        df.selectExpr("*", "explode(sequence(0, length(bin(months)) - 1)) AS _bit")
        .filter("bit_get(months, _bit) = 1")
        .withColumns(
            exprs_by_name(
                month=f"add_months(DATE'1970-01-01', {_MONTHS_PER_BITMASK} * era + _bit - 12 * 1970)"
            )
        )
        .drop("era", "months", "_bit")
    )


def compute_venue_turnover(panel: DataFrame) -> DataFrame:
    """Count ``venues`` per census area and month, and how many ``opened`` and ``closed`` since the previous census.

    The previous census is the latest earlier month with a panel row in any area. A venue that moves to another
    area or leaves the sector counts as closed.
    """
    venue_columns = aliased_exprs(
        **{
            name: f"if(es_hosteleria, {name}, NULL)"
            for name in ("local_id", "id_barrio_local")
        }
    )
    observations = materialize(
        panel.select(*venue_columns, "month", "es_hosteleria").distinct()
    )
    months = sorted(
        row.month for row in observations.select("month").distinct().collect()
    )
    month_pairs = small_table(
        panel.sparkSession, zip(months[1:], months), "month date, previous_month date"
    )
    venue_counts = materialize(
        observations.filter("es_hosteleria")
        .withColumns(
            exprs_by_name(
                last_seen="lag(month) OVER (PARTITION BY local_id, id_barrio_local ORDER BY month)"
            )
        )
        .groupBy("id_barrio_local", "month", "last_seen")
        .count()
    )
    current_counts = venue_counts.join(month_pairs, "month").withColumns(
        exprs_by_name(
            now="count", stayed="if(last_seen = previous_month, count, 0)", before="0L"
        )
    )
    previous_counts = venue_counts.withColumnRenamed("month", "previous_month").join(
        month_pairs, "previous_month"
    )
    return (
        union_all(
            [
                current_counts,
                previous_counts.withColumns(
                    exprs_by_name(now="0L", stayed="0L", before="count")
                ),
            ]
        )
        .groupBy("id_barrio_local", "month", "previous_month")
        .agg(
            *aliased_exprs(
                venues="sum(now)",
                opened="sum(now - stayed)",
                closed="sum(before - stayed)",
            )
        )
    )


def detect_count_jumps(
    panel: DataFrame, threshold_pct: int = JUMP_THRESHOLD_PCT
) -> DataFrame:
    """Return the months in which a district's premises count changes by more than ``threshold_pct`` percent."""
    window_spec = "OVER (PARTITION BY id_distrito_local ORDER BY month)"
    return (
        panel.groupBy("id_distrito_local", "month")
        .agg(*aliased_exprs(premises="count(*)"))
        .selectExpr(
            "id_distrito_local",
            "month",
            f"lag(month) {window_spec} AS previous_month",
            "premises",
            f"lag(premises) {window_spec} AS previous_premises",
        )
        .filter(
            f"100 * abs(premises - previous_premises) > {threshold_pct} * previous_premises"
        )
        .withColumns(
            exprs_by_name(
                change_pct="100 * (premises - previous_premises) / previous_premises"
            )
        )
    )


def _select_panel_columns(df: DataFrame, month: Column) -> DataFrame:
    return df.withColumn("month", month).selectExpr(
        "local_id", "month", *DETAIL_COLUMNS, "year"
    )
