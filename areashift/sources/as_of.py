"""Point-in-time views of the raw tables."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from areashift.functions.sql import literal, aliased_exprs
from areashift.operators.columns import conform_to_schema
from areashift.operators.joins import lookup
from areashift.sources.schemas import RAW_SCHEMAS, column_types
from areashift.sources.tables import RawTables


@dataclass(frozen=True)
class AsOfTables(RawTables):
    """Raw tables filtered to the data known as of ``cutoff``. Rows with a null ``known_from`` are excluded.

    Census rows are filtered by load time and always included if it is null. The population register and registry
    prices use the latest known snapshots from their history tables. Tables without dates are returned unfiltered.
    """

    cutoff: date

    def __getitem__(self, name: str) -> DataFrame:
        match name:
            case "premises" | "activities":
                return self._whole(name).filter(
                    f"fx_carga IS NULL OR fx_carga < {literal(self.cutoff + timedelta(1))}"
                )
            case "income_indicators":
                join_keys = ["distritos", "periodo"]
                return lookup(
                    self._whole(name),
                    self._known("income_releases").select(*join_keys),
                    join_keys,
                    "left_semi",
                )
            case "label_overrides":
                return self._known("label_override_history").drop("known_from")
            case "population_register":
                return self._latest_snapshots(
                    "population_history", "cod_dist_barrio", like=name
                )
            case "registry_prices":
                return self._latest_snapshots(
                    "registry_price_history", "distrito", like=name
                )
        return self._whole(name)

    def _whole(self, name: str) -> DataFrame:
        return super().__getitem__(name)

    def _known(self, name: str) -> DataFrame:
        return self._whole(name).filter(f"known_from <= {literal(self.cutoff)}")

    def _latest_snapshots(
        self, history_table: str, group_key: str, like: str
    ) -> DataFrame:
        known_df = self._known(history_table)
        latest_df = known_df.groupBy(group_key).agg(
            *aliased_exprs(snapshot="max(snapshot)")
        )
        return conform_to_schema(
            lookup(known_df, latest_df, [group_key, "snapshot"], "left_semi"),
            column_types(RAW_SCHEMAS[like]),
        )
