"""Track each layer's upstream dependencies and detect stale layers.

Every stored version records a fingerprint (``stamp``) for each input: the study period, the sizes and modification
times of a raw table's files, or another layer's fingerprint. A layer's own fingerprint is a hash of these, so it is
the same whether the layer was stored or computed on the fly, and rebuilding from the same inputs invalidates nothing.
Any other change propagates to all downstream layers automatically, so jobs never have to invalidate them explicitly.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from areashift.errors import InputError
from areashift.periods import STUDY_CALENDAR, Calendar
from areashift.sources.schemas import RAW_SCHEMAS
from areashift.sources.tables import ABSENT, RawTables
from areashift.sources.versions import Provenance, Version
from areashift.sources.warehouse import Warehouse

PERIOD = "period"
INGESTED_CENSUS = "delivered_census"
MODEL = "risk_model"
REBALANCED_MODEL = "rebalanced_model"

# The direct inputs of each layer. Layers are listed in topological order.
LAYER_INPUTS = {
    "typed_census": (INGESTED_CENSUS,),
    "clean_census": (PERIOD, "premises", "activities", INGESTED_CENSUS),
    "population": ("population_register",),
    "income": ("income_indicators",),
    "prices": ("district_prices",),
    "catalogue": ("area_catalogue",),
    "panel": (PERIOD, INGESTED_CENSUS, "clean_census"),
    "crosswalk": ("panel", "area_catalogue", "manual_crosswalk"),
    "gold": (
        PERIOD,
        "panel",
        "crosswalk",
        "population",
        "income",
        "catalogue",
        "label_overrides",
    ),
    "enriched_gold": (
        "gold",
        "area_catalogue",
        "area_coordinates",
        "registry_prices",
        "metro_stations",
    ),
    MODEL: ("enriched_gold",),
    REBALANCED_MODEL: ("enriched_gold",),
    "predictions": (MODEL, "enriched_gold"),
    "area_reports": (
        MODEL,
        "enriched_gold",
        "area_catalogue",
        "registry_prices",
        "registry_price_history",
    ),
}


def derive_provenance(warehouse: Warehouse, layer: str, *sources: str) -> Provenance:
    """Return the provenance of a layer built only from the stored ``sources``, inheriting other inputs from them."""
    upstream = {name: warehouse.history(name).version().provenance for name in sources}
    inherited = {
        name: stamp
        for source in upstream.values()
        for name, stamp in (source.inputs or {}).items()
    }
    stamps = inherited | {name: source.stamp for name, source in upstream.items()}
    has_all_inputs = stamps.keys() >= set(LAYER_INPUTS[layer])
    return (
        Provenance.of({name: stamps[name] for name in LAYER_INPUTS[layer]})
        if has_all_inputs
        else Provenance()
    )


def has_current_model(warehouse: Warehouse) -> bool:
    """Return whether a saved model exists and was trained on the currently stored enriched table."""
    latest = warehouse.history(MODEL).latest()
    return (
        bool(latest)
        and latest.provenance.inputs
        == derive_provenance(warehouse, MODEL, "enriched_gold").inputs
    )


@dataclass(frozen=True)
class LayerState:
    """A layer's ``stored`` version, if any, and the provenance it would have if it were built now (``due``)."""

    stored: Version | None
    due: Provenance

    @property
    def changed_inputs(self) -> list[str]:
        """The inputs whose fingerprints have changed. Always empty for a manually supplied table."""
        stored_inputs = self.stored and self.stored.provenance.inputs
        return [
            name
            for name, stamp in self.due.inputs.items()
            if stored_inputs and stored_inputs.get(name) != stamp
        ]

    @property
    def is_current(self) -> bool:
        return bool(self.stored) and not self.changed_inputs

    @property
    def stamp(self) -> str:
        return self.stored.provenance.stamp if self.is_current else self.due.stamp

    def __str__(self) -> str:
        if not self.stored:
            return "not stored"
        status = (
            "current"
            if self.is_current
            else f"out of date ({', '.join(self.changed_inputs)} changed)"
        )
        return f"{status}, version {self.stored.number} of {self.stored.written_at}"


class Lineage:
    """One job's view of warehouse lineage. Raw tables are fingerprinted once, so query this before reading them."""

    def __init__(
        self, raw: RawTables, warehouse: Warehouse, calendar: Calendar = STUDY_CALENDAR
    ) -> None:
        self.raw, self.warehouse = raw, warehouse
        self._roots = {PERIOD: str(calendar)}

    def state(self, layer: str) -> LayerState:
        return self._state(layer, {})

    def provenance(self, layer: str) -> Provenance:
        """Return the provenance to record if the layer is built now."""
        return self.state(layer).due

    def is_current(self, layer: str) -> bool:
        return self.warehouse.has(layer) and self.state(layer).is_current

    def require(self, layer: str) -> Version:
        """Return the stored version. Raise ``InputError`` if it is missing or stale, listing any changed inputs."""
        state = self.state(layer)
        if not state.is_current:
            raise InputError(
                f"'{layer}' in {self.warehouse.root} is {state}; run the job that writes it"
            )
        return state.stored

    def read(self, layer: str) -> DataFrame:
        return self.warehouse.read(layer, self.require(layer).number)

    def _state(self, layer: str, stamp_cache: dict[str, str]) -> LayerState:
        for name in LAYER_INPUTS[layer]:
            if name not in stamp_cache:
                stamp_cache[name] = self._stamp(name, stamp_cache)
        expected_provenance = Provenance.of(
            {name: stamp_cache[name] for name in LAYER_INPUTS[layer]}
        )
        return LayerState(self.warehouse.history(layer).latest(), expected_provenance)

    def _stamp(self, name: str, stamp_cache: dict[str, str]) -> str:
        if name in LAYER_INPUTS:
            return self._state(name, stamp_cache).stamp
        if name in RAW_SCHEMAS and name not in self._roots:
            self._roots[name] = self.raw.stamp(name)
        if name in self._roots:
            return self._roots[name]
        latest = self.warehouse.history(name).latest()
        return latest.provenance.stamp if latest else ABSENT
