"""A similarity join that finds each name's best match in a catalogue without comparing all pairs.

Similarity is the Ratcliff/Obershelp ratio ``2M / (len(a) + len(b))``, where the ``M`` matched characters form a common
subsequence. Exact matches skip the search. For the remaining names, ``name_index`` generates every candidate pair that
can exceed the threshold, and only those pairs are scored.

A strict threshold yields far fewer false positives, and most misspellings are minor. A large search therefore starts
with a strict threshold and retries only the unmatched names at the next lower one. Each pass tunes its index to the
sizes of the two tables. Once few names remain, indexing the whole catalogue costs more than computing a similarity
bound against every entry, so they are handled by ``name_blocks``. Their number is capped, so the cost of that step
grows only with the catalogue size.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, lit, pandas_udf
from pyspark.sql.types import DoubleType

from areashift.functions.sql import exprs_by_name, literal, aliased_exprs
from areashift.operators.columns import drop_null_rows, union_all
from areashift.operators.name_blocks import best_matches_per_block, ratio
from areashift.operators.name_index import Budget, NameIndex, Sample, check_threshold
from areashift.operators.ordering import keep_first, top_k
from areashift.runtime import materialize

SIMILARITY_THRESHOLD = 0.75
STRICTER_THRESHOLDS = (0.9, 0.82)


def similarity(names: pd.Series, candidates: pd.Series) -> pd.Series:
    return pd.Series(list(map(ratio, names, candidates)), dtype="float64")


def best_matches(
    names: DataFrame,
    catalogue: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: float = SIMILARITY_THRESHOLD,
    budget: Budget = Budget(),
) -> DataFrame:
    """Match each distinct ``name`` to the most similar catalogue name strictly above ``threshold``.

    Args:
        names: Names to match, with ``name`` and the ``group_cols`` columns.
        catalogue: Reference names, with ``name``, ``code`` and the ``group_cols`` columns.
        group_cols: Columns that must be equal on both sides, such as a district.
        threshold: Similarity that a match must exceed, between 0 and 1.
        budget: Trades index size against the number of candidate pairs. It never changes the result.

    Returns:
        ``group_cols``, ``name``, ``code``, ``matched_name`` and ``similarity``. Ties are broken by the highest code,
        then by the greatest name. Unmatched names are omitted.
    """
    keys = [*group_cols, "name"]
    combined = union_all(
        [
            names.select(*keys, lit(True).alias("wanted")),
            catalogue.select(*keys, "code"),
        ]
    )
    deduped = materialize(
        drop_null_rows(combined, keys)
        .groupBy(*keys)
        .agg(*aliased_exprs(code="max(code)", wanted="max(wanted)"))
    )
    entries = deduped.where("code IS NOT NULL")
    unmatched = deduped.where("wanted AND code IS NULL").select(*keys)

    exact_matches = (
        entries.where("wanted")
        .drop("wanted")
        .withColumns(exprs_by_name(matched_name="name", similarity="1D"))
    )
    fuzzy_matches = top_k_matches(
        unmatched, entries.drop("wanted"), 1, group_cols, threshold, budget
    )
    return exact_matches.unionByName(fuzzy_matches.drop("position"))


def top_k_matches(
    names: DataFrame,
    catalogue: DataFrame,
    k: int,
    group_cols: Sequence[str] = (),
    threshold: float = SIMILARITY_THRESHOLD,
    budget: Budget = Budget(),
) -> DataFrame:
    """Like ``best_matches``, but return up to ``k`` matches per name, each with a 1-based ``position``.

    Both tables should be materialized and unique by name within each group, and every catalogue entry must have a
    ``code``. A name with ``k`` matches above a stricter threshold skips later passes, since any match found at a
    lower threshold would rank below them.
    """
    keys, results = [*group_cols, "name"], []
    names = names.select(*keys)
    direct_limit = (
        min(budget.direct_names, budget.grouped_names)
        if group_cols
        else budget.direct_names
    )
    is_large = names.count() > direct_limit
    check_threshold(threshold)

    def find_matches(queries: DataFrame, min_similarity: float) -> DataFrame:
        if is_large or group_cols:
            index = NameIndex.of(catalogue, min_similarity, budget)
            if is_large:
                index = index.fitted(
                    Sample.of(queries, seed=1), Sample.of(catalogue, seed=2), group_cols
                )
            pairs = _with_similarity(index.candidates(queries, catalogue, group_cols))
        else:
            pairs = best_matches_per_block(
                queries, catalogue, k=k, above=min_similarity
            )
        return top_k(pairs, _match_sort_order(), k, by=keys).where(
            f"similarity > {literal(min_similarity)}"
        )

    for stricter_threshold in STRICTER_THRESHOLDS:
        if is_large and stricter_threshold > threshold:
            matches = materialize(find_matches(names, stricter_threshold))
            resolved_keys = matches.where(f"position = {k}").select(*keys)
            results.append(matches.join(resolved_keys, keys, "left_semi"))
            names = materialize(names.join(resolved_keys, keys, "left_anti"))
            is_large = names.count() > direct_limit
    return union_all([*results, find_matches(names, threshold)])


def nearest_matches(
    names: DataFrame, catalogue: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Like ``best_matches`` without a threshold: a name is omitted only if its group has no catalogue entries."""
    return keep_best_match(
        best_matches_per_block(names, catalogue, group_cols), [*group_cols, "name"]
    )


def keep_best_match(matches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep the match with the highest ``similarity``, then ``code``, then ``matched_name`` in each group."""
    return keep_first(matches, by, _match_sort_order())


def _with_similarity(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "similarity", pandas_udf(similarity, DoubleType())("name", "matched_name")
    )


def _match_sort_order() -> list[Column]:
    return [desc("similarity"), desc("code"), desc("matched_name")]
