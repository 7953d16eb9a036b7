"""Lossless candidate generation for name similarity joins, using a prefix filter and a character count filter.

Two names of lengths ``a`` and ``b`` have a similarity above ``t`` only if they have a common subsequence of
``M = floor(t (a + b) / 2) + 1`` characters. Sort each name's characters by ascending frequency in the catalogue.
Only ``a - M`` of them are outside that subsequence, so its ``k`` rarest are among the name's ``a - M + k`` rarest,
called its *prefix*. The two prefixes, each in its original character order, therefore share a subsequence of
length ``k``.

That subsequence, together with ``M`` and the catalogue name's length, forms a *signature*, and candidate pairs come
from an equi-join on signatures. ``k`` is as large as the row budget allows. Vowels, articles and other frequent
characters sort last and rarely appear in a signature. Candidates must also pass a filter on shared character counts.

The signature count grows with the sum of the table sizes, and the candidate count with their product. For large
tables the budget is therefore tuned: it is increased while sample-based estimates show a lower total cost, which
reduces the fraction of pairs that become candidates.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import combinations, count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    desc,
    explode_outer,
    lit,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from areashift.functions.sql import literal, aliased_exprs, quoted
from areashift.operators.columns import union_all
from areashift.operators.joins import find_skewed_keys, sample_for_skew, salted_join
from areashift.runtime import materialize

# Number of most frequent catalogue characters to rank; all others are treated as equally rare.
RANKED_CHARACTERS = 1024
MAX_BROADCAST_BYTES = 64 << 20
# "letters" comes first because Spark sorts fastest when the leading key has high cardinality.
SIGNATURE_COLUMNS = ["letters", "listed_length", "overlap"]
SAMPLE_NAMES = 1000
# Approximate number of candidate pairs that cost as much as generating and shuffling one signature.
CANDIDATE_PAIRS_PER_SIGNATURE = 20
_BUDGET_STEP = 3
_ROW_BYTES = 80


@dataclass(frozen=True)
class Budget:
    """Signature limits: ``listed`` per catalogue name and overlap, ``sought`` per query name and candidate length.

    The budget never changes the result. Higher limits allow longer signatures, which yield fewer false positives.
    Up to ``direct_names`` query names are searched directly at the requested threshold; beyond that, it is cheaper to
    run a stricter search first and to tune the budget. A grouped search always needs an index, so its cutoff is
    ``grouped_names``.
    """

    listed: int = 60
    sought: int = 500
    direct_names: int = 100_000
    grouped_names: int = 5000

    def times(self, factor: int) -> "Budget":
        return replace(self, listed=factor * self.listed, sought=factor * self.sought)


@dataclass(frozen=True)
class Sample:
    """A sample of a name table, in which each of the ``rows`` represents ``weight`` rows of the full table."""

    rows: DataFrame
    weight: float

    @classmethod
    def of(cls, names: DataFrame, seed: int, size: int = SAMPLE_NAMES) -> "Sample":
        """Sample by hash. Use different seeds for tables being compared, or equal names are sampled together."""
        sampled = names.orderBy(xxhash64(lit(seed), *names.columns)).limit(size)
        return cls(
            materialize(_repartition_names(sampled)), max(names.count() / size, 1)
        )


@dataclass(frozen=True)
class SearchCost:
    """Estimated row counts for a search: ``signatures`` on both sides, and ``meetings``, the rows their join yields."""

    signatures: float
    meetings: float

    @property
    def cost(self) -> float:
        return self.signatures + self.meetings / CANDIDATE_PAIRS_PER_SIGNATURE


@dataclass(frozen=True)
class NameIndex:
    """A signature index for one ``threshold``; ``alphabet`` lists catalogue characters by ascending frequency."""

    alphabet: str
    threshold: Fraction
    budget: Budget

    @classmethod
    def of(
        cls, catalogue: DataFrame, threshold: float, budget: Budget = Budget()
    ) -> "NameIndex":
        check_threshold(threshold)
        char_counts = (
            catalogue.selectExpr("explode(split(name, '')) AS letter")
            .groupBy("letter")
            .count()
        )
        top_chars = (
            char_counts.orderBy(desc("count"), "letter")
            .limit(RANKED_CHARACTERS)
            .collect()
        )
        alphabet = "".join(row.letter for row in reversed(top_chars))
        return cls(alphabet, Fraction(math.floor(threshold * 1000), 1000), budget)

    def fitted(
        self, names: Sample, catalogue: Sample, group_cols: Sequence[str] = ()
    ) -> "NameIndex":
        """Return the index with its budget increased for as long as that lowers the estimated search cost."""
        index = self
        estimate = self.effort(names, catalogue, group_cols)
        # Each step roughly doubles the signatures, so it only helps while candidate pairs dominate the cost.
        while estimate.cost > 2 * estimate.signatures:
            next_index = replace(index, budget=index.budget.times(_BUDGET_STEP))
            next_estimate = next_index.effort(names, catalogue, group_cols)
            if next_estimate.cost >= estimate.cost:
                break
            index, estimate = next_index, next_estimate
        return index

    def effort(
        self, names: Sample, catalogue: Sample, group_cols: Sequence[str] = ()
    ) -> SearchCost:
        """Estimate the cost of searching the full tables from per-signature counts, without running the join."""
        sides = {
            "_sought": self.sought(names.rows),
            "_listed": self.listed(catalogue.rows),
        }
        combined = union_all(
            df.select(*group_cols, *SIGNATURE_COLUMNS, lit(1).alias(side))
            for side, df in sides.items()
        )
        counts = combined.groupBy(*group_cols, *SIGNATURE_COLUMNS).agg(
            (F.count("_sought") * float(names.weight)).alias("_sought"),
            (F.count("_listed") * float(catalogue.weight)).alias("_listed"),
        )
        return SearchCost(
            *counts.selectExpr(
                "nvl(sum(_sought + _listed), 0)", "nvl(sum(_sought * _listed), 0)"
            ).first()
        )

    def candidates(
        self, names: DataFrame, catalogue: DataFrame, group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return the distinct pairs of ``name`` and catalogue ``matched_name`` that may exceed the threshold.

        Each name has at most ``length - overlap`` characters that the other lacks, and the sum of those two limits
        bounds the edit distance.
        """
        filtered = self.meetings(names, catalogue, group_cols).filter(
            "bit_count(mask & ~matched_mask) <= length(name) - overlap"
            " AND bit_count(matched_mask & ~mask) <= listed_length - overlap"
        )
        pairs = filtered.groupBy(
            *filtered.drop(*SIGNATURE_COLUMNS, "mask", "matched_mask").columns
        )
        edit_distance = "levenshtein(name, matched_name, max(length(name) + listed_length - 2 * overlap))"
        return (
            pairs.agg(*aliased_exprs(edits=edit_distance))
            .filter("edits >= 0")
            .drop("edits")
        )

    def meetings(
        self, names: DataFrame, catalogue: DataFrame, group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per name, catalogue entry and shared signature. ``names`` should be materialized.

        If the query signatures are guaranteed to be small, they are broadcast to avoid shuffling the catalogue's.
        Otherwise both sides are shuffled, and skewed signatures are salted.
        """
        join_keys = [*SIGNATURE_COLUMNS, *group_cols]
        query_sigs = self.sought(_repartition_names(names))
        catalogue_sigs = self.listed(_repartition_names(catalogue))
        if self._most_bytes(names) <= MAX_BROADCAST_BYTES:
            return broadcast(query_sigs).join(catalogue_sigs, join_keys)
        skewed_keys = find_skewed_keys(
            self.sought(sample_for_skew(names)),
            self.listed(sample_for_skew(catalogue)),
            join_keys,
        )
        return salted_join(query_sigs, catalogue_sigs, join_keys, skewed_keys)

    def listed(self, catalogue: DataFrame) -> DataFrame:
        """Generate each catalogue entry's signatures for every overlap that a query name may require."""
        numer, denom = self.threshold.as_integer_ratio()
        min_overlap = f"int({numer}L * length(name) DIV {2 * denom - numer} + 1)"
        length_overlap_pairs = f"transform(sequence({min_overlap}, length(name)), overlap -> array(length(name), overlap))"
        return self._signatures(catalogue, length_overlap_pairs).withColumnsRenamed(
            {"name": "matched_name", "mask": "matched_mask"}
        )

    def sought(self, names: DataFrame) -> DataFrame:
        """Generate each query name's signatures for every length that a matching catalogue name may have."""
        numer, denom = self.threshold.as_integer_ratio()
        lengths = f"sequence(1, int({2 * denom - numer}L * length(name) DIV {numer}))"
        overlap = f"int({numer}L * (length(name) + other) DIV {2 * denom} + 1)"
        feasible_lengths = (
            f"filter({lengths}, other -> {overlap} <= least(length(name), other))"
        )
        return self._signatures(
            names, f"transform({feasible_lengths}, other -> array(other, {overlap}))"
        )

    def _signatures(self, names: DataFrame, length_overlap_pairs: str) -> DataFrame:
        """Generate signatures for a SQL array of ``(listed_length, overlap)`` pairs.

        ``mask`` is a bitmask that sets a bit for each character and occurrence number.
        """
        char_struct = f"struct(instr({literal(self.alphabet)}, letter) AS rank, letter AS letter, place AS place)"
        occurrence = "c.place - length(replace(left(name, c.place), c.letter))"
        mask = f"aggregate(ranked, 0L, (bits, c) -> bits | shiftleft(1L, c.rank + 29 * ({occurrence})))"
        rarest = "slice(ranked, 1, length(name) - overlap + width)"
        prefix = f"array_join(sort_array(transform({rarest}, c -> struct(c.place, c.letter AS letter))).letter, '')"
        output_cols = [*map(quoted, names.columns), "mask", "listed_length", "overlap"]
        subsequences_udf = arrow_udf(_subsequences, ArrayType(StringType()))
        return (
            names.selectExpr(
                "*",
                f"sort_array(transform(split(name, ''), (letter, place) -> {char_struct})) AS ranked",
            )
            .selectExpr("*", f"{mask} AS mask")
            .selectExpr(
                "*",
                f"explode(if(name = '', array(array(0, 0)), {length_overlap_pairs})) AS pair",
            )
            .selectExpr(
                "*",
                "pair[0] AS listed_length",
                "pair[1] AS overlap",
                f"{self._width()} AS width",
            )
            .selectExpr(*output_cols, "width", f"{prefix} AS prefix")
            .select(
                *output_cols,
                explode_outer(subsequences_udf("prefix", "width")).alias("letters"),
            )
        )

    def _width(self) -> str:
        """Return the SQL expression for ``k``, using only values available on both sides of the join."""
        numer, denom = self.threshold.as_integer_ratio()
        max_query_length = f"({2 * denom}L * overlap - 1) DIV {numer} - listed_length"
        catalogue_k = _max_subsequence_length_expr(
            "listed_length - overlap", self.budget.listed
        )
        return f"least(overlap, {catalogue_k}, {_max_subsequence_length_expr(f'{max_query_length} - overlap', self.budget.sought)})"

    def _most_bytes(self, names: DataFrame) -> float:
        """Return an upper bound on the size of the query signatures in bytes."""
        length_ratio = (2 - self.threshold) / self.threshold
        max_rows = f"(length(name) * {float(length_ratio - 1 / length_ratio)}D + 1) * greatest({self.budget.sought}, length(name))"
        return names.selectExpr(
            f"coalesce(sum({max_rows} * ({_ROW_BYTES} + octet_length(name))), 0)"
        ).first()[0]


def check_threshold(threshold: float) -> None:
    if not 0.001 <= threshold < 1:
        raise ValueError("the threshold must be at least 0.001 and below 1")


def _repartition_names(names: DataFrame) -> DataFrame:
    """Repartition to a fixed partition count, because Spark's size estimates ignore the fan-out into signatures."""
    return names.repartition(
        int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")), "name"
    )


def _max_subsequence_length_expr(skips: str, max_rows: int) -> str:
    """Return a SQL expression for the largest ``k``, at least 1, such that ``comb(skips + k, k) <= max_rows``."""
    max_lengths = [max_rows]
    while max_lengths[-1] > 1:
        max_lengths.append(
            next(
                k
                for k in count(1)
                if math.comb(len(max_lengths) + k + 1, k + 1) > max_rows
            )
        )
    return f"coalesce(get(array({', '.join(map(str, max_lengths))}), int({skips})), 1)"


def _subsequences(texts: pa.Array, lengths: pa.Array) -> pa.Array:
    """Return each text's distinct subsequences of the given length. The budget bounds their number."""
    rows = zip(texts.to_pylist(), lengths.to_pylist())
    return pa.array(
        (list({*map("".join, combinations(*row))}) for row in rows),
        pa.list_(pa.string()),
    )
