"""Lenient numeric conversions of text fields.

Ridership exports store counts as text with grouping commas and stray
quotes, and station numbers as text that an integer column must accept
without failing.  These expressions never raise under ANSI mode: every
cast only sees text that a pattern has already validated.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading number of a text: optional spaces, sign, digits with an optional
# fraction (or a fraction alone); then an optional exponent.
PLAIN_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
EXPONENT = r"(?:[eE][+-]?[0-9]+)?"

INT_MIN = -2147483648
INT_MAX = 2147483647

# An optional sign then digits, commas allowed between digits (1,234).
GROUPED_INTEGER_PATTERN = r"^[+-]?[0-9]+(,[0-9]+)*\z"
# A decimal with optional grouping commas, fraction and exponent.
GROUPED_DECIMAL_PATTERN = (
    r"^[+-]?(?:[0-9]+(?:,[0-9]+)*(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
)
# Spellings read as booleans.
BOOLEAN_TEXTS = ["True", "False", "TRUE", "FALSE", "true", "false"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_to_bigint(text: Column) -> Column:
    """A text of ASCII digits as a bigint, NULL for anything else or an overflow.

    Up to 18 digits always fit, so they take a plain cast; ``try_cast``
    (slow when it fails) only sees the rare longer texts.
    """
    return (
        F.when(text.rlike(r"^[0-9]{1,18}\z"), text.cast("bigint"))
        .when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))
    )


def leading_number(c, exponent: bool = True) -> Column:
    """The leading number of a text as a double; 0 when there is none, NULL for NULL.

    Without ``exponent``, ``1e3`` is 1.
    """
    # NULL input gives a NULL match, which stays NULL through the cast.
    text = F.regexp_extract(_col(c), f"^ *({PLAIN_NUMBER}{EXPONENT if exponent else ''})", 1)
    return F.when(text == "", F.lit(0.0)).otherwise(text.cast("double"))


def lenient_int(c, exponent: bool = True) -> Column:
    """Store text in an int column without failing.

    Leading number, rounded half away from zero, clamped to the int range,
    0 when there is no leading number and NULL for NULL.
    """
    rounded = F.round(leading_number(c, exponent), 0)
    # ``rounded`` stands here once, since each use would match the text again.
    clamped = F.greatest(F.least(rounded, F.lit(float(INT_MAX))), F.lit(float(INT_MIN)))
    # Unlike a comparison, ``least`` passes over NULL.
    return F.when(_col(c).isNotNull(), clamped.cast("int"))


def count_to_bigint(c) -> Column:
    """A rider count: commas, quotes and outer spaces removed, digits only, else NULL."""
    text = F.trim(F.replace(F.replace(_col(c), F.lit(","), F.lit("")), F.lit('"'), F.lit("")))
    return digits_to_bigint(text)


def is_grouped_integer(c) -> Column:
    return _col(c).rlike(GROUPED_INTEGER_PATTERN)


def is_grouped_decimal(c) -> Column:
    return _col(c).rlike(GROUPED_DECIMAL_PATTERN)


def is_boolean_text(c) -> Column:
    return _col(c).isin(BOOLEAN_TEXTS)


def grouped_to_bigint(c) -> Column:
    """``1,234`` -> 1234; anything that is not a grouped integer -> NULL."""
    col = _col(c)
    digits = F.regexp_replace(F.replace(col, F.lit(","), F.lit("")), r"^\+", "")
    negative = digits.startswith("-")
    magnitude = digits_to_bigint(F.regexp_replace(digits, "^-", ""))
    value = F.when(negative, -magnitude).otherwise(magnitude)
    return F.when(is_grouped_integer(col), value)


def grouped_to_double(c) -> Column:
    """``36.5``, ``1,234.5`` -> double; anything else -> NULL."""
    col = _col(c)
    return F.when(is_grouped_decimal(col), F.replace(col, F.lit(","), F.lit("")).cast("double"))
