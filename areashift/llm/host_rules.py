"""Document-level quality rules and host-level filtering.

A *host* here is a registrable domain with all its subdomains. If most of a host's documents fail the rules, the whole
host is rejected. Its failure rate is first shrunk towards the overall rate using a beta prior fitted to all hosts
(empirical Bayes), so that a small host is not rejected because of a couple of bad pages.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, monotonically_increasing_id

from areashift.functions.sql import exprs_by_name, aliased_exprs, quoted
from areashift.llm import arrays
from areashift.llm.domains import SHARED_SUFFIXES, registrable_domain
from areashift.llm.tables import salted_lookup, stored, unpack_row, pack_row
from areashift.operators.joins import MAX_BROADCAST_ROWS

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)
_COUNT_BITS = 10
_SEARCH_STEPS = 24


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds.

    The first two are the base rules, which reject a document. The first four count towards its host's failure rate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 50
    max_host_rate: float = 0.5
    shared_suffixes: tuple[str, ...] = SHARED_SUFFIXES


@dataclass(frozen=True)
class BetaPrior:
    failures: float
    passes: float


def apply_document_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the ``METRIC_COLUMNS`` of each full text, ``base_failed``, and ``rule_failed`` (any of the four rules).

    ``word_chars`` counts code points in words, ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those
    that duplicate an earlier line. ``n_repeat_words`` counts words covered by a trigram repeated in the text. A null
    or empty text gets 0 for every metric and fails. Rows are checked independently. Existing columns with these names
    are overwritten.
    """
    metrics_udf = arrays.batched_text_udf(
        _compute_text_metrics, ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    )
    metrics_df = docs.select(
        pack_row(), metrics_udf(col("text").cast("string")).alias("measures")
    )
    base_condition = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    extra_condition = (
        f"100 * n_symbols > {rules.max_symbol_percent} * word_chars"
        f" OR 100 * n_dup_lines > {rules.max_dup_line_percent} * n_lines"
    )
    flag_cols = exprs_by_name(
        base_failed=base_condition, rule_failed=f"{base_condition} OR {extra_condition}"
    )
    return unpack_row(
        metrics_df.select("_row", "measures.*").withColumns(flag_cols),
        *METRIC_COLUMNS,
        *flag_cols,
    )


def apply_host_rules(
    checked_df: DataFrame, origin: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``host``, the smoothed ``host_rate``, ``host_rejected`` and ``kept`` to ``apply_document_rules`` output.

    ``origin`` names a column of URLs or host names, of which only the ``registrable_domain`` is used. A document is
    kept unless it fails a base rule or its host is rejected. With a null or empty origin it has no host, so only the
    base rules apply. Duplicate rows are each counted, and existing columns with these names are overwritten.
    ``checked_df`` is materialized so that its metrics are computed only once; drop any unneeded columns first.
    """
    host = registrable_domain(col(quoted(origin)).cast("string"), rules.shared_suffixes)
    extra_cols = [host.alias("host"), monotonically_increasing_id().alias("row_id")]
    docs = stored(
        checked_df.select(pack_row(), "base_failed", "rule_failed", *extra_cols)
    )
    host_scores = stored(score_hosts(docs, rules)).select(
        "host", "host_rate", "host_rejected"
    )
    if host_scores.count() <= MAX_BROADCAST_ROWS:
        joined_df = docs.join(broadcast(host_scores), "host", "left")
    else:
        joined_df = salted_lookup(docs, host_scores, "host", salt="row_id")
    joined_df = joined_df.fillna({"host_rejected": False}).withColumn(
        "kept", expr("NOT (base_failed OR host_rejected)")
    )
    return unpack_row(joined_df, "host", "host_rate", "host_rejected", "kept")


def score_hosts(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the document count, ``rule_failed`` count, posterior mean failure rate and rejection flag per ``host``.

    A host with no failures is never rejected, regardless of the prior.
    """
    count_exprs = aliased_exprs(documents="count(*)", failures="count_if(rule_failed)")
    host_counts = docs.filter("host IS NOT NULL").groupBy("host").agg(*count_exprs)
    prior = fit_prior(host_counts)
    failure_rate = (col("failures") + prior.failures) / (
        col("documents") + prior.failures + prior.passes
    )
    is_rejected = (failure_rate > rules.max_host_rate) & (col("failures") > 0)
    return host_counts.withColumns(
        {"host_rate": failure_rate, "host_rejected": is_rejected}
    )


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior on host failure rates by maximum likelihood. With fewer than two hosts, the prior is uniform.

    A single-page host has little influence on the fit, and a very large host contributes no more than its rate. The
    beta-binomial likelihood needs only a histogram of the counts. Counts are truncated to their most significant bits
    to bound the size of that histogram.
    """
    excess_bits = f"greatest(int(log2(n + 1)) - {_COUNT_BITS}, 0)"
    counts = host_counts.selectExpr(
        "posexplode(array(failures, documents - failures, documents)) AS (kind, n)"
    )
    bucketed = counts.groupBy(
        "kind",
        *aliased_exprs(n=f"shiftleft(shiftright(n, {excess_bits}), {excess_bits})"),
    )
    histogram = sorted(map(tuple, bucketed.count().collect()))
    if sum(freq for kind, _, freq in histogram if kind == 0) < 2:
        return BetaPrior(1.0, 1.0)

    def log_likelihood(mean: float, strength: float) -> float:
        shapes = (mean * strength, (1 - mean) * strength, strength)
        signs = (1, 1, -1)
        return sum(
            signs[k] * freq * (math.lgamma(n + shapes[k]) - math.lgamma(shapes[k]))
            for k, n, freq in histogram
        )

    def fit_mean(strength: float) -> float:
        return _golden_section_search(lambda mean: log_likelihood(mean, strength), 0, 1)

    def profile_log_likelihood(log_strength: float) -> float:
        return log_likelihood(fit_mean(math.exp(log_strength)), math.exp(log_strength))

    strength = math.exp(
        _golden_section_search(
            profile_log_likelihood, *map(math.log, PRIOR_STRENGTH_BOUNDS)
        )
    )
    mean = fit_mean(strength)
    return BetaPrior(mean * strength, (1 - mean) * strength)


def _golden_section_search(
    objective: Callable[[float], float], low: float, high: float
) -> float:
    """Return the point between ``low`` and ``high`` that maximizes a unimodal function."""
    inv_phi = (math.sqrt(5) - 1) / 2
    best = low + inv_phi * (high - low)
    best_value = objective(best)
    for _ in range(_SEARCH_STEPS):
        candidate = low + inv_phi * (best - low)
        if (value := objective(candidate)) >= best_value:
            high, best, best_value = best, candidate, value
        else:
            low, high = high, candidate
    return best


def _compute_text_metrics(texts: pa.Array) -> pa.StructArray:
    words = arrays.TokenizedTexts(texts)
    raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in raw_texts
    ]
    return arrays.make_struct_array(
        n_words=words.counts,
        word_chars=words.per_text(
            pc.utf8_length(words.values.view(pa.large_string())).to_numpy()
        ),
        n_symbols=[
            len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts
        ],
        n_lines=[len(lines) for lines in lines_per_text],
        n_dup_lines=[len(lines) - len(set(lines)) for lines in lines_per_text],
        n_repeat_words=words.per_text(words.in_repeated_window(REPEAT_WINDOW)),
    )
