"""Column validation, schema alignment and reshaping."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from areashift.errors import InputError
from areashift.functions.sql import literal, quoted


def require_columns(
    df: DataFrame, columns: Iterable[str], dataset_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``InputError`` if any of ``columns`` is missing."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise InputError(
            f"{dataset_name} lacks the columns {', '.join(missing_columns)}"
        )
    return df


def require_rows(df: DataFrame, dataset_name: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``InputError`` if it is empty."""
    if df.isEmpty():
        raise InputError(f"{dataset_name} is empty")
    return df


def all_not_null_expr(columns: Iterable[str]) -> str:
    """Build a SQL predicate that is true when all ``columns`` are non-null."""
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)


def null_count_expr(columns: Iterable[str]) -> str:
    """Build a SQL expression that counts the nulls across ``columns`` in each row."""
    return " + ".join(f"int({quoted(name)} IS NULL)" for name in columns)


def drop_null_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.filter(all_not_null_expr(columns))


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select exactly ``columns``, matched case-sensitively, adding missing ones as nulls of the given type."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            (
                quoted(name)
                if name in existing_columns
                else f"CAST(NULL AS {data_type}) AS {quoted(name)}"
            )
            for name, data_type in columns.items()
        )
    )


def to_long(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    name_column: str = "feature",
    value_column: str = "value",
    value_type: str = "double",
) -> DataFrame:
    """Unpivot ``columns`` into one name-value row per input row and column, casting values to ``value_type``."""
    stack_args = ", ".join(
        f"{literal(column)}, CAST({quoted(column)} AS {value_type})"
        for column in columns
    )
    return df.selectExpr(
        *map(quoted, id_columns),
        f"stack({len(columns)}, {stack_args}) AS ({quoted(name_column)}, {quoted(value_column)})",
    )
