"""Collocation mining: find phrases whose parts rarely occur separately."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from areashift.functions.sql import aliased_exprs
from areashift.llm.phrase_trees import GROUP_BYTES, count_phrases
from areashift.llm.tables import salted_lookup, stored
from areashift.operators.ordering import number_rows

SCORE_SCALE = 1_000_000
_PHRASE_KEY = ["lang", "phrase"]


def mine_collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    subsumption_percent: int = 80,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Return every frequent ``phrase`` of two or more words, with its ``lang``, ``occurrences`` and ``score``.

    The score is the Dice coefficient, ``2 * occurrences / (left_count + right_count)``, in millionths and rounded
    down. It is taken at the lowest-scoring split point (``cut``), with ties going to the first. A phrase is dropped
    if a longer frequent phrase accounts for at least ``subsumption_percent`` of its occurrences. ``lang_words`` is
    the total word count of the language.

    Tokenization, nulls, duplicate rows and extra columns are handled as in ``count_phrases``. All arithmetic is exact.
    """
    return score_phrases(
        count_phrases(docs, max_words, min_count, group_bytes), subsumption_percent
    )


def score_phrases(phrase_counts: DataFrame, subsumption_percent: int = 80) -> DataFrame:
    """Score collocations from the materialized output of ``count_phrases``. See ``mine_collocations``."""
    phrases = phrase_counts.filter("size >= 2")
    splits = phrases.selectExpr("*", "explode(sequence(1, int(size) - 1)) AS cut")
    parts_expr = "array(substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - int(size)))"
    parts = splits.selectExpr(
        "*", f"posexplode({parts_expr}) AS (side, words)"
    ).selectExpr(
        *_PHRASE_KEY, "occurrences", "cut", "side", "struct(lang, words) AS part"
    )
    part_counts = phrase_counts.selectExpr(
        "struct(lang, phrase AS words) AS part", "occurrences AS part_count"
    )
    dice_expr = f"{2 * SCORE_SCALE} * {_cast_to_decimal('occurrences')} DIV ({_cast_to_decimal('left_count')} + right_count)"
    min_scores = (
        salted_lookup(parts, part_counts, "part", salt="phrase")
        .repartition(*_PHRASE_KEY)
        .groupBy(*_PHRASE_KEY, "occurrences", "cut")
        .agg(
            *aliased_exprs(
                left_count="sum((1 - side) * part_count)",
                right_count="sum(side * part_count)",
            )
        )
        .groupBy(*_PHRASE_KEY, "occurrences")
        .agg(
            *aliased_exprs(
                weakest=f"min(struct({dice_expr} AS score, cut, left_count, right_count))"
            )
        )
    )
    unsubsumed_df = min_scores.join(
        _max_extension_counts(phrases).hint("merge"), _PHRASE_KEY, "left"
    ).filter(
        f"extended IS NULL OR 100 * {_cast_to_decimal('extended')} < {subsumption_percent} * {_cast_to_decimal('occurrences')}"
    )
    lang_totals = phrase_counts.filter("size = 0").selectExpr(
        "lang", "occurrences AS lang_words"
    )
    scored_df = unsubsumed_df.select(*_PHRASE_KEY, "occurrences", "weakest.*")
    return salted_lookup(scored_df, lang_totals, "lang", salt="phrase", counted=phrases)


def get_top_collocations(collocations: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` collocations per language with their ``rank``, by score, occurrences, then phrase bytes.

    Ranks are computed over range partitions, so a large language is spread across many tasks.
    """
    order = [desc("score"), desc("occurrences"), "phrase"]
    return number_rows(
        stored(collocations), order, by=["lang"], position="rank"
    ).filter(f"rank <= {k}")


def _max_extension_counts(phrases: DataFrame) -> DataFrame:
    """Return each phrase's highest one-word extension count as ``extended``. Longer extensions cannot exceed it."""
    subphrases_expr = "array(substring_index(phrase, ' ', int(size) - 1), substring_index(phrase, ' ', 1 - int(size)))"
    subphrases = phrases.filter("size > 2").selectExpr(
        "lang", f"explode({subphrases_expr}) AS phrase", "occurrences"
    )
    return subphrases.groupBy(*_PHRASE_KEY).agg(
        *aliased_exprs(extended="max(occurrences)")
    )


def _cast_to_decimal(expr: str) -> str:
    return f"CAST({expr} AS decimal(20, 0))"
