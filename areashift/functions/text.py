"""String cleaning, normalization and matching."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    create_map,
    expr,
    initcap,
    left,
    lit,
    replace,
    rlike,
    translate,
    trim,
    try_element_at,
    upper,
)

from areashift.functions.sql import ColumnOrName, literal, quoted

# Characters with the Unicode White_Space property. Excludes four ASCII separators that Python treats as whitespace.
WHITE_SPACE = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)

# Artifacts of decoding UTF-8 as a single-byte encoding, in the order they are removed.
MOJIBAKE_MARKERS = ("ï»¿", "Â", "â€", "Ã")

# Accented letters that are replaced before comparing names, and their ASCII equivalents. Ü is left unchanged.
ACCENTED_CAPITALS = "ÁÉÍÓÚÑ"
PLAIN_CAPITALS = "AEIOUN"


def strip(col: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` is fast but only removes spaces."""
    return btrim(trim(col), lit(WHITE_SPACE))


def unaccent(col: ColumnOrName) -> Column:
    """Replace accented Spanish uppercase letters with their ASCII equivalents."""
    return translate(col, ACCENTED_CAPITALS, PLAIN_CAPITALS)


def normalize_name(col: ColumnOrName) -> Column:
    """Normalize a name for comparison by stripping whitespace, uppercasing and removing accents."""
    return unaccent(upper(strip(col)))


def clean_text(col: ColumnOrName) -> Column:
    """Remove the mojibake markers in order, then uppercase. The original characters are not recovered."""
    for marker in MOJIBAKE_MARKERS:
        col = replace(col, lit(marker))
    return upper(col)


def build_alternation_regex(words: Sequence[str]) -> str:
    """Build a regex that matches any of ``words`` literally. It never matches if ``words`` is empty."""
    return "(?:" + "|".join(map(re.escape, words)) + ")" if words else "(?!)"


def contains_any(col_name: str, substrings: Sequence[str]) -> Column:
    """Return whether the column contains any of ``substrings``. Substring search is faster than a regex here."""
    return expr(
        " OR ".join(
            f"contains({quoted(col_name)}, {literal(substr)})" for substr in substrings
        )
        or "false"
    )


def contains_word(col_name: str, words: Sequence[str]) -> Column:
    """Return whether the column contains any of ``words`` as a whole word, with no adjacent letter or digit."""
    return rlike(
        col_name,
        lit(
            rf"(?<![\p{{L}}\p{{N}}]){build_alternation_regex(words)}(?![\p{{L}}\p{{N}}])"
        ),
    )


def title_label(name: ColumnOrName, aliases: Mapping[str, str]) -> Column:
    """Format a column name for display, using its alias if it has one and otherwise title case: 'Pct Under 30'."""
    title_cased = initcap(translate(name, "_", " "))
    if not aliases:
        return title_cased
    alias_map = create_map(*(lit(text) for pair in aliases.items() for text in pair))
    return coalesce(try_element_at(alias_map, name), title_cased)


def sentence_label(name: ColumnOrName) -> Column:
    """Format a column name for display, capitalizing only its first letter: 'Pct under 30'."""
    words = translate(name, "_", " ")
    return concat(upper(left(words, lit(1))), F.substr(words, lit(2)))
