"""Text cleaning expressions used by the ridership and upload loads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens of the coordinate uploads, matched exactly and
# case-sensitively (the common spreadsheet and dataframe defaults).
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Byte-level substring replacement is several times faster than translate(),
# which looks up every character in a map.

def strip_quotes(c) -> Column:
    """Remove every double quote, inner ones included. NULL stays NULL."""
    return F.replace(_col(c), F.lit('"'), F.lit(""))


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 only; tabs and U+3000 stay."""
    return F.trim(_col(c))


def strip_separators(c) -> Column:
    """Remove every comma, leaving the value as text."""
    return F.replace(_col(c), F.lit(","), F.lit(""))


def strip_padding(c) -> Column:
    """Remove outer white space including tabs and the ideographic space U+3000."""
    return F.regexp_replace(_col(c), r"^[\s　]+|[\s　]+$", "")


def clean_key(c) -> Column:
    """Key-field cleaning of the yearly load: drop every quote, then trim spaces."""
    return trim_spaces(strip_quotes(c))


def null_if_token(c) -> Column:
    """NULL when the text is exactly one of the missing-value tokens."""
    col = _col(c)
    return F.when(~col.isin(NULL_TOKENS), col)
