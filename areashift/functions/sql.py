"""Helpers for writing column expressions as SQL strings.

An SQL string reads like the formula it implements and reaches the JVM in one Py4J call, whereas the same
expression built from ``Column`` operators takes a dozen calls per operator.
"""

import math
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
Scalar = str | bool | int | float | date | None


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def format_identifiers(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted SQL identifiers."""
    return ", ".join(map(quoted, names))


def literal(value: Scalar) -> str:
    """Format a Python value as an SQL literal. Floats become doubles, never decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, date):
        return f"DATE'{value:%Y-%m-%d}'"
    return str(value)


def format_literals(values: Iterable[Scalar]) -> str:
    """Format Python values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def aliased_exprs(**texts: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keyword names, for ``select`` and ``agg``."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in texts.items()]


def exprs_by_name(**texts: str) -> dict[str, Column]:
    """Convert SQL expressions to a dict of columns keyed by name, for ``withColumns``."""
    return {name: F.expr(expr) for name, expr in texts.items()}
