"""Model-agnostic Shapley values for any model that scores a DataFrame.

Each area is scored in many *trials*, in which some of its features are replaced by those of a background area, and
each contribution is a fixed weighted sum of these scores. The trials and their weights are the same for every area,
so they fit in a small broadcast table. Spark explodes each area into its trials, then scores and aggregates them
within the same task.

With many features, the trials are sampled. A *draw* pairs one background area with a random feature permutation and
its reverse (antithetic sampling; Mitchell et al., 2022). Each area starts with a few draws, estimates the required
sample size from their variance, and runs only that many (two-stage sampling; Stein, 1945). Consecutive trials of a
draw differ in a single feature, so the risk model skips the explode and updates its scores incrementally within each
task; see ``walks``.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, product
from typing import Literal, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from areashift.functions.sql import (
    exprs_by_name,
    format_identifiers,
    literal,
    format_literals,
    aliased_exprs,
    quoted,
)
from areashift.ml.sampling import SEED
from areashift.ml.walks import WalkScorer
from areashift.operators.columns import union_all
from areashift.runtime import materialize, small_table

BACKGROUND_AREAS = 50
PERMUTATION_PAIRS = 50
INITIAL_DRAWS = 10
TOLERANCE = 0.003
MAX_TRIALS = 100_000
TRIAL_ROWS_PER_TASK = 2_000_000
# Areas per incremental scoring block, sized so that the intermediate state fits in the CPU cache.
PERMUTATION_BATCH_AREAS = 128


class ScoringModel(Protocol):
    @property
    def features(self) -> list[str]:
        """The model's input columns."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``probability`` column, scoring each row independently."""


class Coalition(NamedTuple):
    """A mask of the features that keep the area's own value, and the weight of its score in each contribution."""

    own: Sequence[bool]
    weights: np.ndarray


# Maps each trial's replacement feature values to its weights. None means the area keeps its own value.
Trials = dict[tuple[float | None, ...], np.ndarray]


def shapley_values(
    df: DataFrame,
    model: ScoringModel,
    method: Literal["exact", "sampled"],
    background_areas: int = BACKGROUND_AREAS,
    order_pairs: int = PERMUTATION_PAIRS,
    seed: int = SEED,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Decompose each area's probability, minus the mean background probability, into per-feature contributions.

    The background set is the areas with the lowest ids. The 'exact' method enumerates every feature subset and raises
    if there are too many. The 'sampled' method spreads at least ``order_pairs`` draws evenly over the background
    areas; the full set of draws is exact for pairwise feature interactions. Sampling stops early for an area once the
    expected mean absolute error of its contributions, relative to using all draws, is within ``tolerance``. With
    either method, the contributions sum exactly to ``probability - base_value``.

    Returns:
        ``area_id``, ``feature``, ``feature_value``, ``contribution``, ``probability`` and ``base_value``. The 'sampled'
        method also returns the area's number of ``draws`` and its expected ``error``.
    """
    if method not in ("exact", "sampled"):
        raise ValueError(f"'{method}' is neither 'exact' nor 'sampled'")
    features = model.features
    features_df = df.selectExpr(
        "area_id", *(f"double({quoted(name)}) AS {quoted(name)}" for name in features)
    )
    areas = materialize(model.score(features_df))
    background_rows = areas.orderBy("area_id").limit(background_areas).collect()
    background = [[area[name] for name in features] for area in background_rows]
    background_scores = [area.probability for area in background_rows]
    base_value = float(np.mean(background_scores)) if background_scores else None

    if method == "exact":
        coalitions = (
            (background_values, _exact_coalitions(len(features)))
            for background_values in background
        )
        contributions_df = materialize(
            _score_draws(
                areas, model, [_build_trials(coalitions, len(background))], "0", "1"
            )
        ).drop("draw")
    else:
        contributions_df = _sample_contributions(
            areas, model, background, background_scores, order_pairs, seed, tolerance
        )
    stack_args = ", ".join(
        f"{literal(name)}, {quoted(name)}, contributions[{i}]"
        for i, name in enumerate(features)
    )
    return areas.join(contributions_df, "area_id").selectExpr(
        "area_id",
        f"stack({len(features)}, {stack_args}) AS (feature, feature_value, contribution)",
        "probability",
        f"double({literal(base_value)}) AS base_value",
        *contributions_df.drop("area_id", "contributions").columns,
    )


def _sample_contributions(
    areas: DataFrame,
    model: ScoringModel,
    background: Sequence[Sequence[float]],
    background_scores: Sequence[float],
    order_pairs: int,
    seed: int,
    tolerance: float,
) -> DataFrame:
    """Estimate each area's ``contributions`` by adaptive sampling, along with its ``draws`` and ``error``.

    Areas that still exceed the tolerance after the second round run all remaining draws.
    """
    rng = np.random.default_rng(seed)
    num_features = len(model.features)
    background_indices = _stratified_background_order(background_scores) * math.ceil(
        order_pairs / max(len(background_scores), 1)
    )
    draws = [(background[i], rng.permutation(num_features)) for i in background_indices]
    if scorer := WalkScorer.of(model):
        score_draws = partial(_score_draws_incrementally, scorer=scorer, draws=draws)
    else:
        score_draws = partial(
            _score_draws,
            model=model,
            draws=[
                _build_trials([(values, _permutation_coalitions(positions))], 1)
                for values, positions in draws
            ],
        )
    # The error scales with sqrt(1 / draws - 1 / max_draws). Aim just below the tolerance so a third round is rare.
    max_draws = len(draws)
    target_error = literal(0.85 * tolerance)
    required_draws_expr = f"int(ceil(1 / (pow({target_error} / error, 2) * (1 / draws - 1 / {max_draws}) + 1 / {max_draws})))"

    estimates_df = areas.selectExpr("area_id", "0 AS draws", "double('inf') AS error")
    round_dfs = []
    for target_draws in (INITIAL_DRAWS, required_draws_expr, max_draws):
        unconverged_df = areas.join(
            estimates_df.filter(f"error > {literal(tolerance)}").drop("contributions"),
            "area_id",
        )
        if round_dfs and unconverged_df.isEmpty():
            break
        round_dfs.append(
            materialize(
                score_draws(
                    unconverged_df,
                    first="draws",
                    stop=f"least({target_draws}, {max_draws})",
                )
            )
        )
        estimates_df = materialize(
            _estimate_contributions(
                union_all(round_dfs),
                [background_scores[i] for i in background_indices],
                num_features,
            )
        )
    return estimates_df


def _stratified_background_order(background_scores: Sequence[float]) -> list[int]:
    """Order the background indices so that consecutive draws cover the range of scores.

    The lowest and highest scores come first, followed by the rest in bit-reversed rank order.
    """
    sorted_indices = np.argsort(background_scores, kind="stable").tolist()
    bit_reversed_ranks = sorted(
        range(1, len(sorted_indices) - 1), key=lambda rank: f"{rank:032b}"[::-1]
    )
    return list(
        dict.fromkeys(
            [
                *sorted_indices[:1],
                *sorted_indices[-1:],
                *(sorted_indices[rank] for rank in bit_reversed_ranks),
            ]
        )
    )


def _estimate_contributions(
    draws_df: DataFrame, background_scores: Sequence[float], num_features: int
) -> DataFrame:
    """Compute a regression estimate of each area's contributions, using the background score as a control variate.

    ``background_scores`` has one entry per draw, including draws not yet run. A draw's contributions sum to the area's
    score minus its background score. Evaluating each feature's regression line at the mean background score therefore
    restores the correct total, and removes most of the background-induced variance from the ``error``.
    """
    mean_score = literal(
        float(np.mean(background_scores)) if background_scores else 0.0
    )
    background_score_expr = f"CAST(array({format_literals(background_scores)}) AS array<double>)[draw] AS level"
    regression_df = (
        draws_df.repartition(
            _compute_num_partitions(draws_df, draws_df.count() * num_features),
            "area_id",
        )
        .selectExpr(
            "area_id",
            background_score_expr,
            "posexplode(contributions) AS (slot, gain)",
        )
        .groupBy("area_id", "slot")
        .agg(
            *aliased_exprs(
                draws="int(count(*))",
                gain="avg(gain)",
                level="avg(level)",
                gains="var_pop(gain)",
            ),
            *aliased_exprs(
                levels="if(min(level) < max(level), var_pop(level), 0)",
                jointly="covar_pop(gain, level)",
            ),
        )
        .withColumns(exprs_by_name(slope="coalesce(try_divide(jointly, levels), 0)"))
    )
    variance_expr = f"greatest(gains - slope * jointly, 0) / greatest(draws - 2, 1) * (1 - draws / {max(len(background_scores), 1)})"
    return regression_df.groupBy("area_id", "draws").agg(
        *aliased_exprs(
            contributions=f"sort_array(collect_list(struct(slot, gain + slope * ({mean_score} - level) AS share))).share",
            error=f"avg(sqrt(2 / pi() * {variance_expr}))",
        )
    )


def _build_trials(
    coalitions_by_background: Iterable[tuple[Sequence[float], Iterable[Coalition]]],
    num_backgrounds: int,
) -> Trials:
    """Build deduplicated trials from each background area's coalitions, averaging the weights over the backgrounds."""
    trials = defaultdict(float)
    for background_values, coalitions in coalitions_by_background:
        for mask, weights in coalitions:
            trials[
                tuple(
                    None if included else value
                    for value, included in zip(background_values, mask)
                )
            ] += (weights / num_backgrounds)
            _check_trial_limit(len(trials))
    return trials


def _check_trial_limit(num_trials: int) -> None:
    if num_trials > MAX_TRIALS:
        raise ValueError(
            f"over {MAX_TRIALS} trials per area; use a smaller background or sample fewer orders"
        )


def _score_draws(
    areas: DataFrame,
    model: ScoringModel,
    draws: Sequence[Trials],
    first: str,
    stop: str,
) -> DataFrame:
    """Score the trials of the draws in ``[first, stop)`` and return the ``contributions`` per area and ``draw``."""
    spark = areas.sparkSession
    offsets = [0, *accumulate(map(len, draws))]
    _check_trial_limit(offsets[-1])
    trial_rows = (
        (draw, *trial) for draw, trials in enumerate(draws) for trial in trials.items()
    )
    trials_df = small_table(
        spark,
        ((trial_id, *trial) for trial_id, trial in enumerate(trial_rows)),
        "trial int, draw int, stand_ins array<double>, weights array<double>",
    )
    offsets_expr = f"array({format_literals(offsets)})"
    pending_df = areas.withColumns(
        exprs_by_name(
            _first=f"{offsets_expr}[{first}]", _stop=f"{offsets_expr}[{stop}]"
        )
    )
    num_rows = pending_df.selectExpr("coalesce(sum(_stop - _first), 0)").first()[0]
    perturbed_exprs = (
        f"coalesce(stand_ins[{i}], {name}) AS {name}"
        for i, name in enumerate(map(quoted, model.features))
    )
    perturbed_df = (
        pending_df.repartition(_compute_num_partitions(pending_df, num_rows), "area_id")
        .selectExpr("*", "explode(sequence(_first, _stop - 1)) AS trial")
        .join(broadcast(trials_df.select("trial", "stand_ins")), "trial")
        .selectExpr("area_id", "trial", *perturbed_exprs)
    )
    weighted_sums = ", ".join(
        f"sum(probability * weights[{i}])" for i in range(len(model.features))
    )
    return (
        model.score(perturbed_df)
        .join(broadcast(trials_df.drop("stand_ins")), "trial")
        .groupBy("area_id", "draw")
        .agg(*aliased_exprs(contributions=f"array({weighted_sums})"))
    )


def _score_draws_incrementally(
    areas: DataFrame,
    scorer: WalkScorer,
    draws: Sequence[tuple[Sequence[float], np.ndarray]],
    first: str,
    stop: str,
) -> DataFrame:
    """Compute the same result as ``_score_draws`` using incremental scoring.

    Each draw holds its background values and the position of each feature in its permutation.
    """
    features = scorer.scaler.features
    values_expr = f"array({format_identifiers(features)}) AS values"
    pending_df = areas.selectExpr(
        "area_id", f"{first} AS first", f"{stop} AS stop", values_expr
    )
    num_steps = (
        2
        * len(features)
        * pending_df.selectExpr("coalesce(sum(stop - first), 0)").first()[0]
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        background_states = [
            scorer.prepare(np.array([background_values], float))
            for background_values, _ in draws
        ]
        blocks = (
            batch.slice(offset, PERMUTATION_BATCH_AREAS)
            for batch in batches
            for offset in range(0, len(batch), PERMUTATION_BATCH_AREAS)
        )
        for block in blocks:
            starts = block["first"].to_numpy()
            stops = block["stop"].to_numpy()
            area_state = scorer.prepare(
                block["values"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(block), -1)
            )
            for draw in range(starts.min(), stops.max()):
                marginals = sum(
                    np.diff(
                        scorer.walk(
                            area_state, background_states[draw], positions.argsort()
                        ),
                        axis=0,
                    )[positions]
                    / 2
                    for positions in _antithetic_pair(draws[draw][1])
                )
                contributions = pa.ListArray.from_arrays(
                    range(0, marginals.size + 1, len(marginals)), marginals.T.ravel()
                )
                columns = {
                    "area_id": block["area_id"],
                    "draw": np.full(len(block), draw, np.int32),
                }
                yield pa.record_batch(
                    columns | {"contributions": contributions}
                ).filter((starts <= draw) & (draw < stops))

    schema = pending_df.selectExpr(
        "area_id", "0 AS draw", "values AS contributions"
    ).schema.toNullable()
    sorted_df = pending_df.repartition(
        _compute_num_partitions(pending_df, num_steps), "area_id"
    ).sortWithinPartitions("first", "stop", "area_id")
    return sorted_df.mapInArrow(score_batches, schema)


def _compute_num_partitions(df: DataFrame, num_exploded_rows: int) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        num_exploded_rows // TRIAL_ROWS_PER_TASK,
    )


def _exact_coalitions(num_features: int) -> Iterator[Coalition]:
    """Yield every feature subset with its Shapley weights."""

    def shapley_weight(num_preceding: int) -> float:
        return 1 / (num_features * math.comb(num_features - 1, num_preceding))

    for mask in product((False, True), repeat=num_features):
        size = sum(mask)
        yield Coalition(
            mask,
            np.array(
                [
                    shapley_weight(size - 1) if included else -shapley_weight(size)
                    for included in mask
                ]
            ),
        )


def _antithetic_pair(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return positions, len(positions) - 1 - positions


def _permutation_coalitions(forward_positions: np.ndarray) -> Iterator[Coalition]:
    """Yield a coalition for each prefix of a permutation and of its reverse.

    Each coalition has a positive weight for the feature added last and a negative weight for the one added next.
    """
    for positions in _antithetic_pair(forward_positions):
        for size in range(len(positions) + 1):
            weights = (positions == size - 1).astype(float) - (positions == size)
            yield Coalition(positions < size, weights / 2)
