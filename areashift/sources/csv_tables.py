"""Read raw tables from CSV files with publisher-specific delimiters and header names."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from areashift.functions.sql import quoted
from areashift.operators.columns import require_columns
from areashift.operators.ordering import number_rows
from areashift.runtime import materialize
from areashift.sources.schemas import RAW_SCHEMAS, column_types

# Semicolon-delimited tables, and aliases for source headers that differ from the schema's column names.
SEMICOLON_TABLES = ("population_register", "income_indicators", "area_catalogue")
HEADER_ALIASES = {"indicadores de renta media": "indicador", "año": "anio"}


@dataclass(frozen=True)
class CsvSource:
    """Reader for ``<table>.csv``: a UTF-8 CSV file, or a directory of such files with the same header.

    With ``multi_line``, quoted values may contain line breaks, but each file is then read by a single task.
    """

    table: str
    multi_line: bool = False

    @property
    def separator(self) -> str:
        return ";" if self.table in SEMICOLON_TABLES else ","

    def path(self, base_dir: str) -> str:
        return f"{base_dir}/{self.table}.csv"

    def read(self, spark: SparkSession, base_dir: str) -> DataFrame:
        """Read the table with its declared schema, matching columns by header name regardless of order or case.

        Surrounding whitespace and quotes are stripped from headers. Empty strings and values that cannot be cast
        to the declared type become null. If a declared ``seq`` column is missing, it is generated from record order.
        """
        raw_df = spark.read.csv(
            self.path(base_dir),
            sep=self.separator,
            header=True,
            escape='"',
            enforceSchema=False,
            multiLine=self.multi_line,
        )
        declared_types = column_types(RAW_SCHEMAS[self.table])
        headers = (name.strip(" \t\"'").lower() for name in raw_df.columns)
        column_names = [HEADER_ALIASES.get(header, header) for header in headers]
        if "seq" in declared_types and "seq" not in column_names:
            raw_df, column_names = _add_record_number(raw_df), [*column_names, "seq"]
        cast_exprs = (
            f"try_cast(nullif({quoted(name)}, '') AS {dtype}) AS {quoted(name)}"
            for name, dtype in declared_types.items()
        )
        return require_columns(
            raw_df.toDF(*column_names), declared_types, self.path(base_dir)
        ).selectExpr(*cast_exprs)


def _add_record_number(df: DataFrame) -> DataFrame:
    """Append a row number as a string column, ordered by file path and position within the file."""
    sort_key_expr = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id()) AS _place"
    numbered_df = number_rows(
        materialize(df.selectExpr("*", sort_key_expr)), ["_place"], position="_seq"
    )
    return numbered_df.selectExpr("* EXCEPT (_place, _seq)", "string(_seq)")
