"""Stream files from a directory and upsert each micro-batch at a cost that scales with the batch, not the table."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from areashift.errors import InputError
from areashift.operators.columns import union_all
from areashift.operators.ordering import keep_first
from areashift.sources import files
from areashift.sources.warehouse import Warehouse

SEGMENTS_PER_COMPACTION = 6


@dataclass(frozen=True)
class FileStreamSource:
    """A landing directory for incoming Parquet files.

    Without a ``poll_interval`` (e.g. '10 minutes'), a job processes the available files and then stops.
    """

    folder: str
    files_per_batch: int = 1000
    poll_interval: str | None = None


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that keeps the row with the lowest ``order`` per key, or the highest if ``greatest``.

    Each batch is appended as a *segment*, and reads deduplicate across segments. Similarly sized segments are
    periodically compacted, so a row is rewritten only a logarithmic number of times. A write is committed once a
    manifest references its segment. Commits alternate between two manifests, so a crash at any point leaves the
    table consistent. Deduplication is associative, commutative and idempotent, so batch boundaries, arrival order
    and replays do not affect the result.
    """

    name: str
    keys: Sequence[str]
    order: Sequence[str]
    greatest: bool = False
    partition: str | None = None

    def follow(
        self,
        warehouse: Warehouse,
        source: FileStreamSource,
        schema: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` on each batch of new files. Restarts resume from the checkpoint."""
        reader = warehouse.spark.readStream.schema(schema).options(
            maxFilesPerTrigger=source.files_per_batch, recursiveFileLookup=True
        )
        trigger = (
            {"processingTime": source.poll_interval}
            if source.poll_interval
            else {"availableNow": True}
        )
        return (
            reader.parquet(source.folder)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", self.path(warehouse, "progress"))
            .trigger(**trigger)
            .start()
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the current row for each key. Filters on key columns are pushed down to the file scan."""
        manifests = self._manifests(warehouse)
        if not manifests:
            raise InputError(
                f"{warehouse.root} holds no table '{self.name}'; run the stream that keeps it"
            )
        return self._resolve(
            warehouse,
            manifests[-1]["segments"],
            StructType.fromJson(manifests[-1]["schema"]),
        )

    def merge(self, warehouse: Warehouse, df: DataFrame, thinned: bool = False) -> None:
        """Deduplicate a batch and append it as a new segment, then compact if needed.

        A trailing run of segments is compacted once its oldest segment is no larger than the rest combined.
        Set ``thinned`` to skip the shuffle when ``df`` already has one row per key and evenly sized partitions.
        """
        manifests = self._manifests(warehouse)
        batch_df = df if thinned else self._balanced(self._winners(df))
        segments = self._commit(
            warehouse, manifests[-1]["segments"] if manifests else [], batch_df
        )
        sizes = [segment["bytes"] for segment in segments]
        for start in range(len(segments) - SEGMENTS_PER_COMPACTION + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                compacted_df = self._resolve(warehouse, segments[start:], df.schema)
                self._commit(warehouse, segments[:start], self._balanced(compacted_df))
                break

    def path(self, warehouse: Warehouse, name: str) -> str:
        return warehouse.path(f"streams/{self.name}/{name}")

    def _winners(self, df: DataFrame) -> DataFrame:
        return keep_first(
            df,
            self.keys,
            [desc(name) if self.greatest else name for name in self.order],
        )

    def _balanced(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", self.partition) if self.partition else df

    def _resolve(
        self, warehouse: Warehouse, segments: list[dict], schema: StructType
    ) -> DataFrame:
        segment_paths = (
            self.path(warehouse, f"segment-{segment['slot']}") for segment in segments
        )
        segment_dfs = (
            warehouse.spark.read.schema(schema).parquet(segment_path)
            for segment_path in segment_paths
        )
        return self._winners(union_all(segment_dfs)).select(*schema.names)

    def _commit(
        self, warehouse: Warehouse, retained_segments: list[dict], df: DataFrame
    ) -> list[dict]:
        """Overwrite an unreferenced slot with ``df``, then commit a manifest of ``retained_segments`` plus that slot."""
        manifests = self._manifests(warehouse)
        used_slots = {
            segment["slot"]
            for manifest in manifests
            for segment in manifest["segments"]
        }
        slot = next(candidate for candidate in count() if candidate not in used_slots)
        segment_path = self.path(warehouse, f"segment-{slot}")
        df.write.option("partitionOverwriteMode", "static").parquet(
            segment_path, "overwrite", self.partition
        )

        segments = [
            *retained_segments,
            {"slot": slot, "bytes": files.size(warehouse.spark, segment_path)},
        ]
        version = manifests[-1]["version"] + 1 if manifests else 0
        manifest = {
            "version": version,
            "schema": df.schema.jsonValue(),
            "segments": segments,
        }
        files.write_json(
            warehouse.spark,
            self.path(warehouse, f"manifest-{version % 2}.json"),
            manifest,
        )
        return segments

    def _manifests(self, warehouse: Warehouse) -> list[dict]:
        """Return the manifests in ascending version order, skipping any that are missing or partially written."""
        manifests = []
        for index in range(2):
            with suppress(InputError):
                manifests.append(
                    files.read_json(
                        warehouse.spark, self.path(warehouse, f"manifest-{index}.json")
                    )
                )
        return sorted(manifests, key=lambda manifest: manifest["version"])
