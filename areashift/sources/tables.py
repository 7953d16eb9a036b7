"""Access the raw input tables, and read or write Parquet and CSV tables at any path."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from areashift.errors import InputError
from areashift.operators.columns import require_columns
from areashift.runtime import small_table
from areashift.sources import files
from areashift.sources.csv_tables import CsvSource
from areashift.sources.listing import compute_fingerprint, list_visible_files
from areashift.sources.schemas import RAW_SCHEMAS, column_types
from areashift.sources.versions import VersionHistory

ABSENT = "absent"


@dataclass(frozen=True)
class RawTables:
    """A directory of ``RAW_SCHEMAS`` tables, each stored as ``<name>.parquet``, ``<name>.csv`` or a warehouse table."""

    spark: SparkSession
    folder: str

    def __contains__(self, name: str) -> bool:
        return self._path(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        """Read the table's declared columns, raising an error if the table or any column is missing."""
        path = self._path(name)
        if path is None:
            raise InputError(f"{self.folder} lacks the table {name}")
        if is_csv(path):
            return CsvSource(name).read(self.spark, self.folder)
        declared_columns = list(column_types(RAW_SCHEMAS[name]))
        df = require_columns(_read_parquet(self.spark, path), declared_columns, name)
        return df if df.columns == declared_columns else df.select(*declared_columns)

    def stamp(self, name: str) -> str:
        """Return a fingerprint that changes whenever the table's files do, without reading any rows."""
        path = self._path(name)
        if path is None:
            return ABSENT
        if version := VersionHistory(self.spark, path).latest():
            return version.provenance.stamp
        return files.get_file_signature(self.spark, path) or compute_fingerprint(
            list_visible_files(self.spark, path)
        )

    def or_empty(self, name: str) -> DataFrame:
        return (
            self[name]
            if name in self
            else small_table(self.spark, [], RAW_SCHEMAS[name])
        )

    def require(self, names: Iterable[str]) -> None:
        """Check that the tables exist, raising an ``InputError`` that lists all missing ones."""
        missing = [name for name in names if name not in self]
        if missing:
            raise InputError(f"{self.folder} lacks the tables {', '.join(missing)}")

    def _path(self, name: str) -> str | None:
        paths = (f"{self.folder}/{name}{suffix}" for suffix in (".parquet", ".csv", ""))
        return next((path for path in paths if files.exists(self.spark, path)), None)


def is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith(".csv")


def read_table(
    spark: SparkSession, candidate_paths: Sequence[str], csv_schema: StructType | str
) -> DataFrame:
    """Read the first path that exists, as CSV with a header if it ends in ``.csv`` and as Parquet otherwise."""
    for path in candidate_paths:
        if not files.exists(spark, path):
            continue
        if is_csv(path):
            return spark.read.csv(
                path,
                csv_schema,
                header=True,
                escape='"',
                enforceSchema=False,
                multiLine=True,
            )
        return _read_parquet(spark, path)
    raise InputError(f"none of these tables exists: {', '.join(candidate_paths)}")


def write_csv(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write UTF-8 CSV with a header and standard quoting, preserving leading and trailing whitespace.

    An existing table is replaced only after the write completes.
    """
    with files.replacing(df.sparkSession, path) as staging_path:
        df.write.csv(
            staging_path,
            sep=separator,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` as CSV or Parquet, depending on its extension, and read it back.

    ``df`` may read from the existing table, which is left intact if the write fails.
    """
    if is_csv(path):
        write_csv(df, path)
        return read_table(df.sparkSession, [path], df.schema)
    with files.replacing(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a warehouse table, or plain Parquet files if the path is not versioned."""
    history = VersionHistory(spark, path)
    return history.read() if history.numbers() else spark.read.parquet(path)
