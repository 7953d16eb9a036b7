"""Versioned datasets with atomic commits.

A job stages a *draft* in a new directory, optionally reads it back for validation, and commits it by atomically
adding a numbered manifest. The manifest maps each partition to its directory, so overwriting one year does not copy
the others. Readers see the previous version until the commit, or if the job fails before it. Files are never modified
or deleted, so concurrent readers are unaffected and any earlier version can be read or restored.
"""

import hashlib
import json
import uuid
from collections.abc import Container, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from areashift.errors import CheckFailed, InputError
from areashift.operators.columns import union_all
from areashift.sources import files

# Manifest key for an unpartitioned dataset. Partitions otherwise have names like 'year=2023'.
UNPARTITIONED_KEY = ""
_DATA_DIR_PREFIX = "data-"


@dataclass(frozen=True)
class Provenance:
    """Fingerprints of a version (``stamp``) and of its ``inputs``. A version without inputs was supplied manually."""

    inputs: Mapping[str, str] | None = None
    stamp: str = field(default_factory=lambda: uuid.uuid4().hex)

    @classmethod
    def of(cls, inputs: Mapping[str, str]) -> "Provenance":
        """Create provenance with a deterministic fingerprint, for output that depends only on its inputs."""
        return cls(
            dict(inputs),
            hashlib.sha256(json.dumps(inputs, sort_keys=True).encode()).hexdigest()[
                :32
            ],
        )

    def edited(self) -> "Provenance":
        """Return a copy with a unique fingerprint, for output that is not fully determined by its inputs."""
        return Provenance(self.inputs)


@dataclass(frozen=True)
class Version:
    """A version manifest. ``parts`` maps partitions to draft directories; if ``schema`` is set, they form one table."""

    number: int
    parts: Mapping[str, str]
    schema: dict | None
    provenance: Provenance
    written_at: str


@dataclass(frozen=True)
class VersionHistory:
    """All versions of the dataset under ``root``."""

    spark: SparkSession
    root: str

    def numbers(self) -> list[int]:
        names = files.list_names(self.spark, f"{self.root}/_versions")
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def latest(self) -> Version | None:
        numbers = self.numbers()
        return self.version(numbers[-1]) if numbers else None

    def version(self, number: int | None = None) -> Version:
        """Load the given version, or the latest by default. Raise ``InputError`` if it does not exist."""
        if number is None:
            if latest := self.latest():
                return latest
            raise InputError(
                f"{self.root} has no complete version; run the job that writes it"
            )
        manifest = files.read_json(self.spark, self._manifest(number))
        return Version(
            **manifest | {"provenance": Provenance(**manifest["provenance"])}
        )

    def folders(self, number: int | None = None) -> dict[str, str]:
        """Return the directory of each partition, for use with any reader."""
        return {
            part: f"{self.root}/{draft}/{part}"
            for part, draft in sorted(self.version(number).parts.items())
        }

    def read(
        self, number: int | None = None, excluded_parts: Container[str] = ()
    ) -> DataFrame:
        """Read a version, skipping ``excluded_parts``. Columns are matched by name and null if missing from a file."""
        version = self.version(number)
        if version.schema is None:
            raise InputError(
                f"{self.root} is no single table; read its folders one by one"
            )
        schema = StructType.fromJson(version.schema)
        parts = {
            part: draft
            for part, draft in version.parts.items()
            if part not in excluded_parts
        }

        def read_draft(draft: str) -> DataFrame:
            paths = (
                f"{self.root}/{draft}/{part}"
                for part, part_draft in parts.items()
                if part_draft == draft
            )
            return (
                self.spark.read.schema(schema)
                .option("basePath", f"{self.root}/{draft}")
                .parquet(*paths)
            )

        drafts = sorted(set(parts.values()))
        return (
            union_all(map(read_draft, drafts))
            if drafts
            else _create_empty_df(self.spark, schema)
        )

    def draft(self) -> "Draft":
        return Draft(self, f"{_DATA_DIR_PREFIX}{uuid.uuid4().hex}")

    def restore(self, number: int) -> Version:
        """Restore an earlier version as the latest, preserving its provenance."""
        return self.append(self.version(number), self.latest())

    def unused_folders(self, keep: int = 2) -> list[str]:
        """List data directories not referenced by the last ``keep`` versions, including failed drafts.

        They are safe to delete while no job is running.
        """
        referenced = {
            draft
            for number in self.numbers()[-max(keep, 1) :]
            for draft in self.version(number).parts.values()
        }
        drafts = (
            name
            for name in files.list_names(self.spark, self.root)
            if name.startswith(_DATA_DIR_PREFIX)
        )
        return [f"{self.root}/{name}" for name in drafts if name not in referenced]

    def append(self, version: Version, previous: Version | None) -> Version:
        """Commit ``version`` as the successor of ``previous``. Raise ``CheckFailed`` on a concurrent write conflict."""
        now = datetime.now(UTC).isoformat(timespec="seconds")
        version = replace(
            version, number=previous.number + 1 if previous else 1, written_at=now
        )
        if not files.create_json(
            self.spark, self._manifest(version.number), asdict(version)
        ):
            raise CheckFailed(
                f"another job has just changed {self.root}; run this one again"
            )
        return version

    def _manifest(self, number: int) -> str:
        return f"{self.root}/_versions/{number:06}.json"


@dataclass(frozen=True)
class Draft:
    """Staged files for a new version, invisible to readers until ``commit``."""

    history: VersionHistory
    name: str

    @property
    def folder(self) -> str:
        return f"{self.history.root}/{self.name}"

    def write(self, df: DataFrame, partition_column: str | None = None) -> DataFrame:
        """Write ``df`` to the draft directory and read it back."""
        df.write.parquet(self.folder, partitionBy=partition_column)
        return df.sparkSession.read.schema(df.schema).parquet(self.folder)

    def write_part(self, part: str, df: DataFrame) -> DataFrame:
        """Write one partition with its own schema and read it back, inferring the schema from its files."""
        df.write.parquet(f"{self.folder}/{part}")
        return df.sparkSession.read.parquet(f"{self.folder}/{part}")

    def written_parts(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.history.spark, self.folder)
            if "=" in name
        ]

    def cover(self, parts: Iterable[str], schema: StructType) -> None:
        """Write an empty Parquet file for each partition in ``parts`` that has not been written."""
        for part in {*parts} - {UNPARTITIONED_KEY, *self.written_parts()}:
            self.write_part(
                part,
                _create_empty_df(self.history.spark, schema).drop(
                    part.partition("=")[0]
                ),
            )

    def commit(
        self,
        provenance: Provenance,
        schema: StructType | None = None,
        parts: Iterable[str] = (UNPARTITIONED_KEY,),
        keep_others: bool = False,
    ) -> Version:
        """Commit ``parts`` as a new version, creating empty partitions for any that were not written.

        With ``keep_others``, the remaining partitions of the previous version are retained.
        """
        new_parts = dict.fromkeys(parts, self.name)
        self.cover(new_parts, schema)
        previous = self.history.latest()
        existing_parts = previous.parts if previous and keep_others else {}
        if UNPARTITIONED_KEY in existing_parts:
            raise InputError(f"{self.history.root} has no parts that could be replaced")
        return self.history.append(
            Version(
                0,
                existing_parts | new_parts,
                schema and schema.jsonValue(),
                provenance,
                "",
            ),
            previous,
        )


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema).limit(0)
