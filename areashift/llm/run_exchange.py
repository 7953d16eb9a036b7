"""Multi-level shuffle with bounded fan-out for a distributed merge sort of front-coded suffixes.

Regular sampling of the sorted runs yields *splitters*, which partition the suffixes into *ranges* the size of one run.
Splitting a run at every splitter would leave single-suffix slices, which front coding cannot compress. Each level
therefore splits a run into only ``fan_out`` slices, one per *zone* of consecutive ranges. A zone's tasks merge their
slices back into full runs and split those into narrower zones, until each zone is a single range (Kurpicz, Mehnert,
Sanders and Schimek, "Scalable Distributed String Sorting", 2024).

The splitters stay in a DataFrame. Each task, like the driver, holds fewer than ``fan_out`` of them.
"""

from bisect import bisect_right
from collections.abc import Iterator
from itertools import count, pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from areashift.functions.sql import exprs_by_name
from areashift.llm import arrays
from areashift.llm.sorted_runs import front_decode, merge_runs
from areashift.llm.tables import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    repartition_round_robin,
    stored,
)
from areashift.operators.ordering import number_rows

SUFFIXES_FIELD = f"suffixes array<struct<shared int, tail binary, lead binary, {DOC_KEY_SCHEMA}, start long>>"
SAMPLES_FIELD = f"samples array<struct<sample binary, {DOC_KEY_SCHEMA}, start long>>"

_POSITION_COLUMNS = [*DOC_KEY, "start"]
_RUN_SLICE_SCHEMA = f"range long, crowded boolean, {SUFFIXES_FIELD}"


class Run(NamedTuple):
    """Decoded sorted suffixes, with their LCP array (``shared``) and their lead and position columns (``origins``)."""

    strings: list[bytes]
    shared: np.ndarray
    origins: dict[str, pa.Array]

    @classmethod
    def decode(cls, suffixes: pa.StructArray) -> "Run":
        origins = dict(zip(suffixes.type.names, suffixes.flatten()))
        lcps = origins.pop("shared").to_numpy()
        tails = origins.pop("tail").to_numpy(zero_copy_only=False)
        return cls(front_decode(lcps.tolist(), tails), lcps, origins)

    @classmethod
    def merge(cls, pieces: pa.ListArray) -> "Run":
        (strings, _, origins), (order, lcps) = cls.decode(
            pieces.flatten()
        ), merge_run_slices(pieces)
        sorted_origins = {name: values.take(order) for name, values in origins.items()}
        return cls([strings[index] for index in order.tolist()], lcps, sorted_origins)


class _ZoneSplitters:
    """The splitters that partition the zone starting at range ``first`` into narrower zones."""

    def __init__(self, splitters: pa.Table, first: int) -> None:
        splitters = splitters.sort_by("number")
        rows = zip(
            *(
                splitters[name].to_pylist()
                for name in ["crowded", "sample", *_POSITION_COLUMNS]
            )
        )
        self.keys = [row if row[0] else row[:2] for row in rows]
        self.zones = np.r_[first, splitters["number"].to_numpy()]

    def cut(self, run: Run, crowded: bool) -> pa.RecordBatch:
        """Split a run into one front-coded slice per zone, keyed by the zone's first ``range``.

        Only the first suffix of each slice is stored in full.
        """
        positions = (
            run.origins[name].to_numpy().tolist() for name in _POSITION_COLUMNS
        )
        zones = self.zones[
            [
                bisect_right(self.keys, suffix)
                for suffix in zip(repeat(crowded), run.strings, *positions)
            ]
        ]
        # This sort only reorders equal strings, so the LCP array stays valid.
        order = np.argsort(zones, kind="stable")
        first, last = arrays.run_bounds(zones[order])
        lcps = run.shared.astype(np.int32)
        lcps[first] = 0
        suffixes = arrays.make_struct_array(
            shared=lcps,
            tail=pa.array(
                [string[lcp:] for string, lcp in zip(run.strings, lcps.tolist())],
                pa.binary(),
            ),
            **{name: values.take(order) for name, values in run.origins.items()},
        )
        columns = [
            zones[order[first]],
            np.full(len(first), crowded),
            arrays.make_list_array(suffixes, last - first + 1),
        ]
        return pa.record_batch(columns, ["range", "crowded", "suffixes"])


def exchange_runs(runs: DataFrame, samples_per_range: int, fan_out: int) -> DataFrame:
    """Split the persisted runs' ``suffixes`` into sorted slices and shuffle each to its ``range`` and ``task``."""
    splitters = _select_splitters(runs, samples_per_range)
    num_ranges = splitters.count() + 1
    widths = compute_zone_widths(num_ranges, fan_out)
    slices = _split_runs(
        runs, _ZoneSplitters(splitters.filter(f"number % {widths[0]} = 0").toArrow(), 0)
    )
    for width, next_width in pairwise(widths):
        slices = stored(
            _merge_and_cut(slices, splitters, num_ranges, width, next_width)
        )
    # Also append each ``crowded`` splitter to the preceding range, which holds its earlier duplicates.
    suffix_expr = f"struct(0 AS shared, sample AS tail, X'' AS lead, {', '.join(_POSITION_COLUMNS)})"
    boundary_slices = splitters.filter("crowded").selectExpr(
        "number - 1 AS range", "crowded", f"array({suffix_expr}) AS suffixes"
    )
    return repartition_round_robin(slices.union(boundary_slices), "range", num_ranges)


def compute_zone_widths(ranges: int, fan_out: int) -> list[int]:
    """Return the number of ranges per zone after each level, down to 1, using the fewest levels and a uniform fan-out."""
    if fan_out < 2:
        raise ValueError("a level cuts a run into at least two pieces")
    num_levels = next(n for n in count(1) if fan_out**n >= ranges)
    uniform_fan_out = next(n for n in count(1) if n**num_levels >= ranges)
    return [uniform_fan_out**level for level in reversed(range(num_levels))]


def merge_run_slices(pieces: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted slices with a loser tree and return the sort order and LCP array of their suffixes."""
    lcps, tails, *_ = pieces.flatten().flatten()
    offsets = arrays.lengths_to_offsets(pieces.value_lengths().to_numpy()).tolist()
    order, merged_lcps = merge_runs(
        lcps.to_numpy().tolist(), tails.to_numpy(zero_copy_only=False).tolist(), offsets
    )
    return np.array(order), np.array(merged_lcps)


def _select_splitters(runs: DataFrame, samples_per_range: int) -> DataFrame:
    """Select evenly spaced samples as splitters, each with the ``number`` of the range that it starts.

    Suffixes flagged ``crowded`` sort last, with ties broken by position, so duplicates of one may span many ranges.
    """
    samples = runs.select("crowded", inline("samples"))
    splitters = number_rows(samples, samples.columns).filter(
        f"position % {samples_per_range} = 0"
    )
    return stored(
        splitters.selectExpr(
            *samples.columns, f"position DIV {samples_per_range} AS number"
        )
    )


def _split_runs(runs: DataFrame, zone_splitters: _ZoneSplitters) -> DataFrame:
    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for crowded, run in zip(batch["crowded"].to_pylist(), batch["suffixes"]):
                yield zone_splitters.cut(Run.decode(run.values), crowded)

    return (
        runs.filter("size(suffixes) > 0")
        .select("crowded", "suffixes")
        .mapInArrow(split_batches, _RUN_SLICE_SCHEMA)
    )


def _merge_and_cut(
    pieces: DataFrame, splitters: DataFrame, ranges: int, width: int, narrower: int
) -> DataFrame:
    """Run one shuffle level: merge the slices of each zone of ``width`` ranges into as many runs, then split them again."""

    def merge_and_split(
        key: tuple, group_slices: pa.Table, group_splitters: pa.Table
    ) -> pa.Table:
        zone_splitters = _ZoneSplitters(
            group_splitters, key[0].as_py() // width * width
        )
        batches = []
        for crowded in pc.unique(group_slices["crowded"]).to_pylist():
            matching_slices = (
                group_slices["suffixes"]
                .filter(pc.equal(group_slices["crowded"], crowded))
                .combine_chunks()
            )
            batches.append(zone_splitters.cut(Run.merge(matching_slices), crowded))
        return (
            pa.Table.from_batches(batches)
            if batches
            else group_slices.select(["range", "crowded", "suffixes"])
        )

    salt_expr = (
        f"xxhash64({', '.join(f'suffixes[0].{name}' for name in _POSITION_COLUMNS)})"
    )
    salted_slices = pieces.withColumns(
        exprs_by_name(
            merger=f"range + pmod({salt_expr}, least({width}, {ranges} - range))"
        )
    )
    inner_splitters = splitters.filter(
        f"number % {narrower} = 0 AND number % {width} != 0"
    )
    zone_start = f"number - number % {width}"
    replicated_splitters = repartition_round_robin(
        inner_splitters, f"(number DIV {narrower})", ranges
    ).selectExpr(
        *splitters.columns,
        f"explode(sequence({zone_start}, least({zone_start} + {width}, {ranges}) - 1)) AS merger",
    )
    slice_groups, splitter_groups = (
        repartition_round_robin(df, "merger", ranges).groupBy("merger", "task")
        for df in (salted_slices, replicated_splitters)
    )
    return slice_groups.cogroup(splitter_groups).applyInArrow(
        merge_and_split, _RUN_SLICE_SCHEMA
    )
