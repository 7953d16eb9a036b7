"""Bucket probabilities and risk levels into the published categories. These functions take column names."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, rlike, upper, when

from areashift.functions.sql import literal, quoted
from areashift.functions.text import strip

RISK_BANDS = ("ALTO", "MEDIO", "BAJO")
HIGH_RISK_THRESHOLD = 0.65
MEDIUM_RISK_THRESHOLD = 0.35
DECISION_THRESHOLD = 0.5

# Other tables encode the three bands as a Spanish stem, a numeric level or an English word.
BAND_PATTERNS = {
    "BAJO": r"BAJ|\A(0|0\.0|LOW)\z",
    "MEDIO": r"MED|\A(1|1\.0)\z",
    "ALTO": r"ALT|\A(2|2\.0|HIGH)\z",
}


def risk_band(probability_col: str) -> Column:
    """Return 'ALTO' for a probability of at least 0.65, 'MEDIO' for at least 0.35, otherwise 'BAJO'."""
    return expr(
        f"""CASE WHEN {quoted(probability_col)} >= {literal(HIGH_RISK_THRESHOLD)} THEN 'ALTO'
                 WHEN {quoted(probability_col)} >= {literal(MEDIUM_RISK_THRESHOLD)} THEN 'MEDIO'
                 ELSE 'BAJO' END"""
    )


def predict_label(
    probability_col: str, threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return 1 if the probability is at or above the threshold and 0 if it is below."""
    return expr(f"int({quoted(probability_col)} >= {literal(threshold)})")


def outcome(
    probability_col: str, label_col: str, threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return the prediction's confusion matrix category: 'TP', 'FP', 'FN' or 'TN'."""
    actual = f"{quoted(label_col)} = 1"
    return expr(
        f"if({quoted(probability_col)} >= {literal(threshold)}, if({actual}, 'TP', 'FP'), if({actual}, 'FN', 'TN'))"
    )


def normalize_band(level_col: str) -> Column:
    """Map known spellings of a risk level to 'BAJO', 'MEDIO' or 'ALTO'; strip and uppercase any other value."""
    text = upper(strip(expr(f"string({quoted(level_col)})")))
    bands = [
        when(rlike(text, lit(pattern)), band) for band, pattern in BAND_PATTERNS.items()
    ]
    return coalesce(*bands, text)
