"""Expected results computed from the reference SQL, and table assertions that ignore row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from areashift.plans.statements import SqlStatementLoader
from areashift.sources.schemas import RAW_SCHEMAS
from areashift.sources.warehouse import Warehouse

TOLERANCE = 1e-9


class DuckDbReference:
    """An in-memory DuckDB database over a directory of raw tables that caches each statement's result."""

    def __init__(
        self, data_dir: str, statements: SqlStatementLoader | None = None
    ) -> None:
        self.statements = statements or SqlStatementLoader()
        self.connection = duckdb.connect()
        self._built = set()
        for table in RAW_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            self.connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'"
            )

    def table(self, name: str) -> pa.Table:
        for step in [*self.statements.prerequisites(name), name]:
            if step not in self._built:
                self.connection.execute(
                    f"CREATE TABLE {step} AS {self.statements.text(step)}"
                )
                self._built.add(step)
        return self.query(f"SELECT * FROM {name}")

    def query(self, text: str) -> pa.Table:
        return pa.table(self.connection.sql(text))


def read_csv(warehouse: Warehouse, relative_path: str) -> DataFrame:
    """Read a CSV export or report with all columns as strings."""
    return warehouse.spark.read.csv(
        warehouse.path(relative_path), header=True, escape='"'
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which includes the final AQE plan once ``df`` has been collected."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, order and types match, and that the rows match in any order."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _columns(actual_table) == _columns(expected)
    assert_same_rows(_rows(actual_table), _rows(expected))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows, including duplicates, match in any order. Floats are compared within ``TOLERANCE``."""
    actual_rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual_rows, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:10]}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(row, expected_row), f"{row} != {expected_row}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list of {field.type.value_type}"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def _rows(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first, so floating-point error cannot change which rows are compared."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list, int))
    ]
    numeric_values = [
        round(value, 6) for value in row if isinstance(value, (float, int))
    ]
    return exact_values, numeric_values


def _is_close(value: object, other: object) -> bool:
    if value == other:
        return True
    if isinstance(value, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(value) == len(other) and all(map(_is_close, value, other))
    if isinstance(value, float) and isinstance(other, (int, float)):
        return math.isclose(value, other, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return False
