"""Storage for the tables, models, exports and reports that jobs produce."""

import logging
from collections.abc import Iterable
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from areashift.runtime import new_scratch_path
from areashift.sources import files
from areashift.sources.tables import write_csv
from areashift.sources.versions import UNPARTITIONED_KEY, VersionHistory, Provenance

log = logging.getLogger(__name__)


def year_part(year: int) -> str:
    return f"year={year}"


class Warehouse:
    """A folder of results; without ``root``, a new one under ``spark.checkpoint.dir``.

    ``<name>/``   a table or a model, with all its versions; see ``versions``.
    ``model/``    lists of features.
    ``exports/``  CSV for people and other tools.
    ``reports/``  what jobs found: figures as JSON, lists of rows as CSV.

    The warehouse holds what was written. Whether that still follows from its inputs is for ``jobs.lineage`` to say.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or new_scratch_path(spark, "warehouse")

    def path(self, relative_path: str) -> str:
        return f"{self.root}/{relative_path}"

    def history(self, name: str) -> VersionHistory:
        return VersionHistory(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        return bool(self.history(name).numbers())

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read a snapshot of a table at ``version`` (default: latest). Later writes do not affect the result."""
        return self.history(name).read(version)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_col: str | None = None,
        provenance: Provenance | None = None,
    ) -> DataFrame:
        """Atomically overwrite a table and return the new version. ``df`` may read from the previous version."""
        draft = self.history(name).draft()
        draft.write(df, partition_col)
        partitions = draft.written_parts() if partition_col else [UNPARTITIONED_KEY]
        return self.read(
            name, draft.commit(provenance or Provenance(), df.schema, partitions).number
        )

    def replace_years(
        self,
        name: str,
        df: DataFrame,
        years: Iterable[int],
        provenance: Provenance | None = None,
    ) -> DataFrame:
        """Atomically overwrite the year partitions in ``df`` and in ``years``, and return the new version.

        A listed year with no rows in ``df`` is cleared. The files of all other partitions are left untouched.
        """
        draft = self.history(name).draft()
        draft.write(df, "year")
        partitions = [*draft.written_parts(), *map(year_part, years)]
        return self.read(
            name,
            draft.commit(
                provenance or Provenance(), df.schema, partitions, keep_others=True
            ).number,
        )

    def year_folders(self, name: str) -> dict[int, str]:
        """Map each stored year to its partition directory. The result is empty if the table does not exist."""
        folders = self.history(name).folders() if self.has(name) else {}
        return {
            int(partition_spec.partition("=")[2]): folder
            for partition_spec, folder in folders.items()
        }

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List directories unreferenced by the last ``keep_versions`` versions of each table and model.

        Superseded exports and reports are included. Nothing is deleted automatically.
        """
        histories = map(self.history, files.list_names(self.spark, self.root))
        unused = [
            folder
            for history in histories
            if history.numbers()
            for folder in history.unused_folders(keep_versions)
        ]
        leftover_outputs = (
            files.list_leftover_outputs(self.spark, self.path(name))
            for name in ("exports", "reports")
        )
        return [*unused, *chain.from_iterable(leftover_outputs)]

    def export(self, name: str, df: DataFrame) -> None:
        write_csv(df, self.path(f"exports/{name}.csv"))

    def report(self, name: str, **metrics: Any) -> None:
        """Log a job's metrics and save them as a JSON report."""
        log.info("%s: %s", name, metrics)
        with files.replacing(
            self.spark, self.path(f"reports/{name}.json")
        ) as staging_path:
            files.write_json(self.spark, staging_path, metrics)

    def read_report(self, name: str) -> dict[str, Any]:
        return files.read_json(self.spark, self.path(f"reports/{name}.json"))

    def report_rows(self, name: str, df: DataFrame) -> None:
        """Write row-level findings of any size to a CSV report and log its path."""
        path = self.path(f"reports/{name}.csv")
        write_csv(df, path)
        log.info("%s: listed in %s", name, path)
