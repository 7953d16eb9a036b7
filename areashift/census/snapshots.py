"""The census premises and activities tables, and the join between them."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from areashift.functions.sql import (
    exprs_by_name,
    format_identifiers,
    aliased_exprs,
    quoted,
)
from areashift.operators.columns import drop_null_rows, union_all
from areashift.operators.joins import skew_aware_left_join, estimate_partitions_and_skew
from areashift.periods import STUDY_CALENDAR, Calendar

# Maps source column names to their names in the loaded census.
COLUMN_RENAMES = {
    "id_local": "local_id",
    "desc_epigrafe": "descripcion_actividad",
    "fx_datos_ini": "fecha_apertura",
}

# The id comes first because Spark sorts fastest when the leading key has high cardinality.
JOIN_KEY = ["local_id", "fecha", "year"]
PREMISES_COLUMNS = [
    "id_distrito_local",
    "desc_distrito_local",
    "id_barrio_local",
    "desc_barrio_local",
    "coordenada_x_local",
    "coordenada_y_local",
    "desc_situacion_local",
    "rotulo",
    "cod_postal",
    "hora_apertura1",
    "fx_carga_x",
]
ACTIVITY_COLUMNS = [
    "id_seccion",
    "desc_seccion",
    "id_division",
    "desc_division",
    "id_epigrafe",
    "descripcion_actividad",
    "fecha_apertura",
    "fx_carga_y",
]


@dataclass(frozen=True)
class Census:
    """Premises and their activities, which join on ``JOIN_KEY``.

    The join is many-to-many, so it can be far larger than either side. Only ``joined`` computes it in full.
    Cleaning deduplicates each side first, and reports aggregate one side weighted by the other's row counts.
    """

    premises: DataFrame
    activities: DataFrame

    @classmethod
    def of(
        cls,
        premises: DataFrame,
        activities: DataFrame,
        calendar: Calendar = STUDY_CALENDAR,
    ) -> "Census":
        """Build a census from the raw tables, filtering ``fecha`` to the calendar's months and renaming columns."""

        def load(
            raw: DataFrame, seq_col: str, load_time_col: str, columns: list[str]
        ) -> DataFrame:
            return (
                raw.filter(calendar.holds("fecha"))
                .withColumnsRenamed(
                    {**COLUMN_RENAMES, "seq": seq_col, "fx_carga": load_time_col}
                )
                .selectExpr(
                    seq_col,
                    "try_cast(left(fecha, 4) AS int) AS year",
                    "fecha",
                    "local_id",
                    *columns,
                )
            )

        return cls(
            load(premises, "premises_seq", "fx_carga_x", PREMISES_COLUMNS),
            drop_null_rows(
                load(activities, "activity_seq", "fx_carga_y", ACTIVITY_COLUMNS),
                ["local_id"],
            ),
        )

    def joined(self) -> DataFrame:
        """Left join premises to their activities in the same month; unmatched premises get null activity columns."""
        joined_df = skew_aware_left_join(self.premises, self.activities, JOIN_KEY)
        return joined_df.selectExpr(
            "premises_seq",
            "activity_seq",
            *reversed(JOIN_KEY),
            *PREMISES_COLUMNS,
            *ACTIVITY_COLUMNS,
        )

    def parts(self) -> list["Census"]:
        """Split the census into non-skewed and skewed keys, for callers that aggregate each side before joining.

        The first part is already repartitioned by key into bounded-size partitions. Any skewed keys, including a month's
        null ids if there are many, form a second part. It is left unshuffled so that each task can pre-aggregate its rows.
        """
        sides = self.premises, self.activities
        keyed_sides = [
            side.withColumns(
                exprs_by_name(_key=f"struct({format_identifiers(JOIN_KEY)})")
            )
            for side in sides
        ]
        num_partitions, skewed_keys = estimate_partitions_and_skew(
            ["_key"], *keyed_sides
        )
        skewed_parts = []
        if skewed_keys is not None:
            sides = (
                side.join(skewed_keys, "_key", "left_anti").drop("_key")
                for side in keyed_sides
            )
            skewed_parts = [
                Census(
                    *(
                        side.join(skewed_keys, "_key", "left_semi").drop("_key")
                        for side in keyed_sides
                    )
                )
            ]
        return [
            Census(*(side.repartition(num_partitions, *JOIN_KEY) for side in sides)),
            *skewed_parts,
        ]

    def count_joined(
        self,
        premises_conditions: Mapping[str, str],
        activity_conditions: Mapping[str, str],
    ) -> DataFrame:
        """Count the join's ``total_rows`` per year, and how many of them satisfy each named condition.

        Each side is aggregated per key first, so the join is one-to-one. Unmatched premises satisfy none of the
        ``activity_conditions``.
        """

        def count_per_key(
            df: DataFrame, count_col: str, conditions: Mapping[str, str]
        ) -> DataFrame:
            counts = {name: f"count_if({quoted(name)})" for name in conditions}
            return df.groupBy(*JOIN_KEY).agg(
                *aliased_exprs(**counts, **{count_col: "count(*)"})
            )

        def join_counts(part: Census) -> DataFrame:
            activity_counts = count_per_key(
                part.activities, "_activities", activity_conditions
            ).hint("merge")
            return count_per_key(part.premises, "_premises", premises_conditions).join(
                activity_counts, JOIN_KEY, "left"
            )

        sum_exprs = {
            "total_rows": "sum(_premises * coalesce(_activities, 1))",
            **{
                name: f"sum({name} * coalesce(_activities, 1))"
                for name in premises_conditions
            },
            **{
                name: f"sum(_premises * coalesce({name}, 0))"
                for name in activity_conditions
            },
        }
        flagged = Census(
            self.premises.select(*JOIN_KEY, *aliased_exprs(**premises_conditions)),
            self.activities.select(*JOIN_KEY, *aliased_exprs(**activity_conditions)),
        )
        return (
            union_all(map(join_counts, flagged.parts()))
            .groupBy("year")
            .agg(*aliased_exprs(**sum_exprs))
        )

    def weighted_premises(self, column: str) -> DataFrame:
        """Return a premises column's non-null values per key, with the joined row count as ``copies``."""
        return union_all(
            _weight_by_join_matches(part.premises, column, part.activities, "left")
            for part in self.parts()
        )

    def weighted_activities(self, column: str) -> DataFrame:
        """Return an activity column's non-null values per key, with the joined row count as ``copies``."""
        return union_all(
            _weight_by_join_matches(part.activities, column, part.premises, "inner")
            for part in self.parts()
        )


def _weight_by_join_matches(
    side: DataFrame, column: str, other_side: DataFrame, how: str
) -> DataFrame:
    value_counts = drop_null_rows(side, [column]).groupBy(*JOIN_KEY, column).count()
    match_counts = (
        other_side.groupBy(*JOIN_KEY)
        .agg(*aliased_exprs(partners="count(*)"))
        .hint("merge")
    )
    return value_counts.join(match_counts, JOIN_KEY, how).selectExpr(
        "year", column, "count * coalesce(partners, 1) AS copies"
    )
