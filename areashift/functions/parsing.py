"""Parse numbers and dates from strings. Invalid values become null instead of raising an error."""

from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    contains,
    lit,
    nanvl,
    regexp_extract,
    replace,
    rlike,
    substring,
    trim,
    try_to_date,
    when,
    year,
    zeroifnull,
)

from areashift.functions.sql import ColumnOrName
from areashift.functions.text import strip

# An optional sign, digits with at most one decimal point, and an optional exponent. A plain cast would also
# accept 'NaN', 'Infinity' and '1d'.
PADDED_NUMBER_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)

# The population register's label for its open-ended top age group, and the age it maps to.
TOP_AGE_LABEL = "100 o+"
TOP_AGE = 100.0

# Supported formats for opening dates: a regex that must match the whole string, and its Spark datetime pattern.
DATE_FORMATS = {
    "[0-9]{2}/[0-9]{2}/[0-9]{4}": "dd/MM/yyyy",
    "[0-9]{4}-[0-9]{2}-[0-9]{2}": "yyyy-MM-dd",
    "[0-9]{6}": "yyyyMM",
}


def is_number(col: ColumnOrName) -> Column:
    """Return whether the string is a number with '.' as its decimal separator, ignoring surrounding whitespace."""
    return rlike(col, lit(PADDED_NUMBER_PATTERN))


def parse_number(col: ColumnOrName, decimal_comma: bool = False) -> Column:
    """Parse a string as a double. With ``decimal_comma``, a comma is also accepted as the decimal separator.

    Strings that start with 1-9 and end in a digit skip the regex, as a cast accepts them only if they are decimals.
    """
    col = (F.col(col) if isinstance(col, str) else col).cast("string")
    # ':' follows '9' in ASCII. Comparing whole strings is much cheaper than decoding their first character.
    use_fast_path = (
        (col >= "1") & (col < ":") & contains(lit(digits), substring(col, -1, 1))
    )
    if decimal_comma:
        col = replace(col, lit(","), lit("."))
    # A failed cast builds a full error message, so null out values that do not match the regex before casting.
    extracted = when(is_number(col), regexp_extract(col, PADDED_NUMBER_PATTERN, 1))
    return when(use_fast_path, col).otherwise(extracted).try_cast("double")


def parse_id(col: ColumnOrName) -> Column:
    """Parse a string as a bigint ID: '12.0' becomes 12 and invalid values become 0.

    The value is cast through a decimal because a double would lose precision and make IDs above 2^53 collide.
    """
    as_decimal = regexp_extract(col, PADDED_NUMBER_PATTERN, 1).try_cast(
        "decimal(38,18)"
    )
    return zeroifnull(as_decimal.try_cast("bigint"))


def parse_age(col: ColumnOrName) -> Column:
    """Parse an age in years from the population register, mapping ``TOP_AGE_LABEL`` to ``TOP_AGE``."""
    return coalesce(parse_number(trim(col)), when(strip(col) == TOP_AGE_LABEL, TOP_AGE))


def parse_month(col: ColumnOrName) -> Column:
    """Parse a YYYYMM string as the first day of that month."""
    return try_to_date(col, "yyyyMM")


def parse_date(col: ColumnOrName) -> Column:
    """Parse a date that exactly matches one of ``DATE_FORMATS``. Invalid dates, including year 0, become null."""
    candidates = [
        when(rlike(col, lit(rf"\A{pattern}\z")), try_to_date(col, date_format))
        for pattern, date_format in DATE_FORMATS.items()
    ]
    parsed_date = coalesce(*candidates)
    return when(year(parsed_date) > 0, parsed_date)


def nan_to_null(col: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any other number."""
    return nanvl(col, lit(None))
