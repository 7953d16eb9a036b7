"""Exact percentiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from areashift.functions.sql import literal, format_literals, aliased_exprs, quoted
from areashift.operators.joins import attach_group_totals
from areashift.runtime import materialize

SKETCH_ACCURACY = 10_000
MAX_VALUES = 100_000
_MAX_CUTS = 1000


def exact_percentiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    extra: Mapping[str, str] | None = None,
    accuracy: int = SKETCH_ACCURACY,
    max_values: int = MAX_VALUES,
) -> DataFrame:
    """Return one row per group with a linearly interpolated percentile for each entry of ``quantiles``.

    Spark's built-in ``percentile`` holds all distinct values of a group in one task. For large groups,
    ``narrow_brackets`` first finds lower and upper bounds on each percentile. The final pass clamps values to those
    bounds, which preserves the percentile and leaves at most ``max_values`` other values in a task.

    Nulls and NaN are ignored. ``extra`` specifies additional aggregates to compute in the final pass.
    """
    value_expr = _nan_to_null_expr(value_col)
    brackets = narrow_brackets(
        df, value_col, list(quantiles.values()), by, accuracy, max_values
    )

    def build_percentile_expr(i: int, quantile: float) -> str:
        clamped = (
            value_expr
            if brackets is None
            else f"least(greatest({value_expr}, _low_{i}), _high_{i})"
        )
        return f"percentile({clamped}, {literal(quantile)}) FILTER (WHERE {value_expr} IS NOT NULL)"

    agg_exprs = {
        name: build_percentile_expr(i, quantile)
        for i, (name, quantile) in enumerate(quantiles.items())
    }
    bracketed = df if brackets is None else attach_group_totals(df, brackets, by)
    return bracketed.groupBy(*by).agg(*aliased_exprs(**agg_exprs, **(extra or {})))


def narrow_brackets(
    df: DataFrame,
    value_col: str,
    quantiles: Sequence[float],
    by: Sequence[str],
    accuracy: int,
    max_values: int,
) -> DataFrame | None:
    """Return bounds ``_low_<i>`` and ``_high_<i>`` on the i-th percentile of each group larger than ``max_values``.

    Returns None if no group is that large. At most ``max_values`` values lie strictly between the bounds. Each pass
    sketches only the values inside the previous bracket, with a rank error of ``1 / accuracy``, and by default reduces
    them by a factor of about 350, so a trillion values take three passes.
    """
    if accuracy < 20 or max_values < 10:
        raise ValueError(
            "the accuracy is at least 20, and a task holds at least 10 values"
        )
    # The initial margin covers the sketch's error plus two ranks of the smallest group that gets a bracket.
    values = df.select(*by, *aliased_exprs(_value=_nan_to_null_expr(value_col)))
    margin = 3 / min(accuracy, max_values)
    bound_quantiles = [
        bound
        for q in quantiles
        for bound in (max(q - margin, 0.0), min(q + margin, 1.0))
    ]
    bound_cols = [
        f"_{side}_{i}" for i in range(len(quantiles)) for side in ("low", "high")
    ]
    brackets = materialize(
        values.groupBy(*by)
        .agg(
            *aliased_exprs(
                _size="count(_value)",
                _ends=f"percentile_approx(_value, array({format_literals(bound_quantiles)}), {accuracy})",
            )
        )
        .filter(f"_size > {max_values}")
        .select(
            *by,
            "_size",
            *aliased_exprs(
                **{name: f"_ends[{i}]" for i, name in enumerate(bound_cols)}
            ),
        )
    )
    largest_group = brackets.select("_size").orderBy("_size", ascending=False).first()
    if largest_group is None:
        return None
    num_bins = min(accuracy, _MAX_CUTS)
    max_remaining = largest_group[0] * (2 * margin + 2 / accuracy) + 2
    while max_remaining > max_values:
        brackets = materialize(
            _refine_brackets(
                attach_group_totals(values, brackets, by),
                quantiles,
                by,
                accuracy,
                num_bins,
            )
        )
        max_remaining = max_remaining * (8 / accuracy + 2 / num_bins) + 3
    return brackets


def _refine_brackets(
    bracketed: DataFrame,
    quantiles: Sequence[float],
    by: Sequence[str],
    accuracy: int,
    num_bins: int,
) -> DataFrame:
    """Split each bracket into equal-frequency bins and narrow it to those that may contain the two target ranks."""
    grid = format_literals(edge / num_bins for edge in range(num_bins + 1))
    margin = literal(3 / accuracy)
    agg_exprs, bound_exprs = {}, {}
    for i, quantile in enumerate(quantiles):
        inner_value = f"if(_low_{i} < _value AND _value < _high_{i}, _value, NULL)"
        agg_exprs[f"_rank_{i}"] = (
            f"floor({literal(quantile)} * (_size - 1)) - count_if(_value <= _low_{i})"
        )
        agg_exprs[f"_inside_{i}"] = f"nullif(count({inner_value}), 0)"
        agg_exprs[f"_cuts_{i}"] = (
            f"percentile_approx({inner_value}, array({grid}), {accuracy})"
        )
        lower_edge = f"least(floor({num_bins} * greatest(_rank_{i} / _inside_{i} - {margin}, -1)), {num_bins})"
        upper_edge = f"greatest(ceil({num_bins} * least((_rank_{i} + 2) / _inside_{i} + {margin}, 2)), 0)"
        for bound_col, edge in ((f"_low_{i}", lower_edge), (f"_high_{i}", upper_edge)):
            bound_exprs[bound_col] = (
                f"coalesce(get(_cuts_{i}, int({edge})), {bound_col})"
            )
    return (
        bracketed.groupBy(*by, "_size", *bound_exprs)
        .agg(*aliased_exprs(**agg_exprs))
        .select(*by, "_size", *aliased_exprs(**bound_exprs))
    )


def _nan_to_null_expr(value_col: str) -> str:
    return f"nanvl(double({quoted(value_col)}), NULL)"


def exact_percentile(df: DataFrame, value_col: str, quantile: float) -> float | None:
    """Return one exact percentile of a column, or None if it has no values."""
    return exact_percentiles(df, value_col, {"percentile": quantile}).first()[
        "percentile"
    ]


def approximate_quartiles(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute the count, min, max and approximate quartiles per group, in one pass with bounded memory."""
    column = quoted(value_col)
    quartiles = f"percentile_approx({column}, array(0.25D, 0.5D, 0.75D), {accuracy})"
    return df.groupBy(*by).agg(
        *aliased_exprs(
            n=f"count({column})",
            min_value=f"min({column})",
            p25=f"{quartiles}[0]",
            p50=f"{quartiles}[1]",
            p75=f"{quartiles}[2]",
            max_value=f"max({column})",
        )
    )
