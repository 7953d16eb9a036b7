"""Test the generic operators on multi-partition data against NumPy and plain Python references."""

import math
import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from areashift.errors import InputError
from areashift.operators import correlation, imputation, joins, ordering
from areashift.operators.percentiles import exact_percentiles, narrow_brackets
from areashift.runtime import collect_bounded
from tests.expected import assert_same_rows, get_physical_plan


@pytest.fixture
def many_partitions(settings):
    settings(
        {
            "spark.sql.shuffle.partitions": 11,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture(scope="module")
def lumpy_values():
    """Return skewed (id, group, value) rows where one group and one value each cover over a third of the rows."""
    rng = random.Random(1)
    groups = ["big", "big", "small", None]
    return [
        (
            n,
            rng.choice(groups),
            rng.choice([5.0, 5.0, rng.lognormvariate(2, 2), -n / 7, None]),
        )
        for n in range(6000)
    ]


def test_lookup_matches_null_keys_only_when_enabled(table):
    df = table([(1,), (2,), (None,)], "k int")
    lookup_df = table([(1, "one"), (None, "none")], "k int, name string")
    assert_same_rows(
        joins.lookup(df, lookup_df, ["k"]), [(1, "one"), (2, None), (None, None)]
    )
    assert_same_rows(
        joins.lookup(df, lookup_df, ["k"], "inner", match_nulls=True),
        [(1, "one"), (None, "none")],
    )


def test_lookup_supports_aqe_skew_join(spark, settings, many_partitions):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 1000) AS k"
    )
    joined_df = joins.lookup(df, df.groupBy("k").count(), ["k"])
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "cuts",
    [[], [(1, 3, 50), (2, 1, 4), (3, 5, 1), (4, 1, 2)]],
    ids=["none crowded", "crowded"],
)
@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(table, cuts, how):
    left_df = table(
        [(1, "a"), (1, "a"), (1, "b"), (2, "c"), (3, "d"), (5, "e"), (None, "f")],
        "k int, l string",
    )
    right_df = table(
        [(1, n % 40) for n in range(90)] + [(2, 0), (4, 0), (5, None), (None, 0)],
        "k int, r int",
    )
    skewed_keys_df = (
        table(cuts, "k int, _left_parts bigint, _right_parts bigint") if cuts else None
    )
    assert_same_rows(
        joins.salted_join(left_df, right_df, ["k"], skewed_keys_df, how),
        left_df.join(right_df, "k", how).collect(),
    )


@pytest.mark.parametrize(
    ("left_hot", "right_hot"), [("-1", "id"), ("NULL", "id"), ("id", "1")]
)
def test_skew_aware_left_join_spreads_hot_key_across_partitions(
    spark, many_partitions, left_hot, right_hot
):
    df = spark.range(0, 90_000, numPartitions=40)
    left_df, right_df = (
        df.selectExpr(f"if(id % 3 = 0, {hot_key}, id) AS k")
        for hot_key in (left_hot, right_hot)
    )
    joined_df = joins.skew_aware_left_join(left_df, right_df, ["k"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == left_df.join(right_df, "k", "left").count()
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


def test_broadcast_if_small_respects_row_limit(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    df = spark.range(10)
    assert "BroadcastHashJoin" in get_physical_plan(
        df.join(joins.broadcast_if_small(df, 10), "id")
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        df.join(joins.broadcast_if_small(df, 9), "id")
    )


def test_keep_first_partially_deduplicates_before_shuffle(spark):
    deduplicated_df = ordering.keep_first(
        spark.range(0, 100, numPartitions=4).selectExpr("id", "id % 3 AS k"),
        ["k"],
        ["id"],
    )
    assert "Partial" in get_physical_plan(deduplicated_df)
    assert_same_rows(deduplicated_df, [(0, 0), (1, 1), (2, 2)])


def test_running_totals_continue_across_range_partitions(
    table, lumpy_values, many_partitions
):
    df = table(lumpy_values, "id int, g string, v double").drop("v")
    totals_df = ordering.running_totals(
        df, [desc("id")], {"place": "1L", "total": "id"}, by=["g"]
    )
    expected = []
    for group in ("big", "small", None):
        ids = sorted((n for n, g, _ in lumpy_values if g == group), reverse=True)
        expected += [
            (n, group, rank, total)
            for rank, (n, total) in enumerate(zip(ids, accumulate(ids)), 1)
        ]
    assert_same_rows(totals_df, expected)


def test_rank_values_counts_ties(table, lumpy_values, many_partitions):
    ranked_df = ordering.rank_values(
        table(lumpy_values, "id int, g string, v double"), "v"
    )
    non_null_values = np.array([v for _, _, v in lumpy_values if v is not None])
    expected = [
        (
            (n, None, None)
            if v is None
            else (
                n,
                int((non_null_values < v).sum()),
                int((non_null_values == v).sum()),
            )
        )
        for n, _, v in lumpy_values
    ]
    assert_same_rows(ranked_df.select("id", "rows_ahead", "rows_tied"), expected)


@pytest.mark.parametrize(
    ("accuracy", "held"), [(20, 300), (500, 10), (10_000, 10), (10_000, 100_000)]
)
def test_percentiles_are_exact_at_any_sketch_accuracy(
    table, lumpy_values, accuracy, held
):
    quantiles = {
        "least": 0.0,
        "p10": 0.1,
        "p50": 0.5,
        "p77": 0.77,
        "p99": 0.99,
        "most": 1.0,
    }
    missing_value_rows = [
        (0, "empty", None),
        (0, "empty", math.nan),
        (0, "big", math.nan),
    ]
    df = table(
        lumpy_values + missing_value_rows, "id int, g string, v double"
    ).repartition(7)

    def compute_expected(*groups):
        values = [v for _, g, v in lumpy_values if g in groups and v is not None]
        return np.quantile(values, list(quantiles.values())).tolist()

    expected_by_group = [
        (group, *compute_expected(group)) for group in ("big", "small", None)
    ] + [("empty", *[None] * 6)]
    assert_same_rows(
        exact_percentiles(
            df, "v", quantiles, ["g"], accuracy=accuracy, max_values=held
        ),
        expected_by_group,
    )
    overall_df = exact_percentiles(
        df, "v", quantiles, accuracy=accuracy, max_values=held
    )
    assert_same_rows(overall_df, [compute_expected("big", "small", None)])


@pytest.mark.parametrize("size", [2_000, 400_000])
def test_bracket_size_is_bounded_at_any_input_size(spark, size):
    df = spark.range(size).selectExpr(f"id * 7919 % {size} AS v")
    _, *bounds = narrow_brackets(
        df, "v", [0.0, 0.3, 1.0], [], accuracy=200, max_values=50
    ).first()
    for quantile, low, high in zip([0.0, 0.3, 1.0], bounds[::2], bounds[1::2]):
        assert low <= quantile * (size - 1) <= high <= low + 51


def test_impute_median_interpolates_and_skips_all_null_columns(table):
    df = table(
        [(v, None) for v in (1.0, 2.0, 3.0, 4.0, None, math.nan)],
        "v double, empty double",
    )
    imputed_df = imputation.impute_median(df, ["v", "empty"])
    assert_same_rows(imputed_df, [(v, None) for v in (1.0, 2.0, 3.0, 4.0, 2.5, 2.5)])


def test_carry_forward_does_not_overwrite_existing_rows(table):
    df = table(
        [("a", 2023, 1.0), ("a", 2024, 2.0), ("b", 2022, 3.0)],
        "s string, year int, v double",
    )
    filled_df = imputation.carry_forward(df, ["s"], "year", 2023, 2025)
    assert_same_rows(
        filled_df,
        [("a", 2023, 1.0), ("a", 2024, 2.0), ("a", 2025, 1.0), ("b", 2022, 3.0)],
    )


def test_bivariate_fits_handle_constant_sparse_and_perfectly_correlated_columns(table):
    df = table(
        [
            (1.0, 0.1, 1.0, None, 2.0),
            (2.0, 0.1, 5.0, 4.0, 4.0),
            (4.0, 0.1, None, math.nan, 8.0),
        ],
        "y double, flat double, two double, one double, twice double",
    )
    assert_same_rows(
        correlation.bivariate_fits(df, ["flat", "two", "one", "twice"], "y"),
        [
            ("flat", 3, None, None, None, None, None, "weak", False),
            ("two", 2, 1.0, 1.0, 1.0, 0.25, 0.75, "strong", False),
            ("one", 1, 0.0, 0.0, 1.0, None, None, "weak", False),
            ("twice", 3, 1.0, 1.0, 0.0, 0.5, 0.0, "strong", True),
        ],
    )


def test_correlation_matrix_returns_all_pairs_for_empty_input(table):
    matrix_df = correlation.correlation_matrix(
        table([], "a double, b double"), ["a", "b"]
    )
    assert_same_rows(matrix_df, [(x, y, 0, None) for x in "ab" for y in "ab"])


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(InputError):
        collect_bounded(spark.range(4), 3, "rows")


def test_keep_min_by_preserves_entire_row_including_nulls(table):
    rows = [
        (1, 5, "b", 2),
        (1, 4, None, 1),
        (1, 4, None, 1),
        (2, 0, "c", 3),
        (2, None, "d", None),
        (None, 7, "e", 4),
    ]
    deduplicated_df = ordering.keep_min_by(
        table(rows, "key int, seq bigint, text string, number int"), ["key"], "seq"
    )
    assert_same_rows(
        deduplicated_df, [(1, 4, None, 1), (2, None, "d", None), (None, 7, "e", 4)]
    )
