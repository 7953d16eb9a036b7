"""Type inference, casting and profiling for string columns that may hold numbers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, when

from areashift.functions.parsing import parse_number
from areashift.functions.sql import ColumnOrName, aliased_exprs, quoted
from areashift.operators.columns import to_long

PADDED_INTEGER_PATTERN = r"(?U)\A\s*+([+-]?[0-9]++)\s*+\z"
# Ordered from narrowest to widest.
CANDIDATE_TYPES = ("bigint", "double", "string")


def try_cast_text(text: ColumnOrName, data_type: str) -> Column:
    """Cast text to a 'bigint' or a finite 'double', ignoring surrounding whitespace. Return null if invalid."""
    if data_type == "bigint":
        return regexp_extract(text, PADDED_INTEGER_PATTERN, 1).try_cast("bigint")
    return when(F.abs(parse_number(text)) < float("inf"), parse_number(text))


def infer_column_types(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``total_rows``, the non-null count ``filled`` and ``stored_type`` per group and ``column_name``.

    ``stored_type`` is the first of ``CANDIDATE_TYPES`` that fits every value, or 'string' if all values are null.
    """
    type_index = when(try_cast_text("value", "bigint").isNotNull(), 0).when(
        try_cast_text("value", "double").isNotNull(), 1
    )
    max_type_index = F.max(when(col("value").isNotNull(), type_index.otherwise(2)))
    long_df = to_long(df, by, columns, "column_name", value_type="string")
    inferred_type = lit(list(CANDIDATE_TYPES))[coalesce(max_type_index, lit(2))].alias(
        "stored_type"
    )
    return long_df.groupBy(*by, "column_name").agg(
        *aliased_exprs(total_rows="count(*)", filled="count(value)"), inferred_type
    )


def apply_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the types from ``infer_column_types``. Columns that remain strings are not trimmed."""

    def cast_column(name: str) -> Column:
        data_type = types.get(name, "string")
        column = col(quoted(name))
        return (
            column
            if data_type == "string"
            else try_cast_text(column, data_type).alias(
                name, metadata=df.schema[name].metadata
            )
        )

    return df.select(*map(cast_column, df.columns))


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``total_rows``, ``filled``, ``distinct_values`` and the numeric range and mean per ``column_name``."""
    dtypes = dict(df.dtypes)
    # Adding zero normalises -0.0 to 0.0, so distinct strings correspond to distinct numbers.
    normalised_df = df.withColumns(
        {name: col(quoted(name)) + 0.0 for name in columns if dtypes[name] == "double"}
    )
    value_counts_df = (
        to_long(normalised_df, [], columns, "column_name", value_type="string")
        .groupBy("column_name", "value")
        .count()
    )
    is_numeric = col("column_name").isin(
        [name for name in columns if dtypes[name] != "string"]
    )
    # Scale down only when values are large enough to overflow the sum, since scaling makes tiny values underflow.
    non_null_count = "sum(nvl2(value, count, 0))"
    scale = "pow(2, 64)"
    unscaled_mean, scaled_mean = (
        f"try_divide(sum({term} * count), {non_null_count})"
        for term in ("number", f"number / {scale}")
    )
    mean_expr = (
        f"if(max(abs(number)) < 1e280, {unscaled_mean}, {scaled_mean} * {scale})"
    )
    parsed_df = value_counts_df.withColumn(
        "number", when(is_numeric, col("value").try_cast("double"))
    )
    return parsed_df.groupBy("column_name").agg(
        *aliased_exprs(
            total_rows="sum(count)",
            filled=non_null_count,
            distinct_values="count(value)",
        ),
        *aliased_exprs(minimum="min(number)", maximum="max(number)", mean=mean_expr),
    )
