"""Splitting CSV lines that are already rows of a table.

Raw exports arrive as one row per physical line.  Splitting runs as one
regular-expression pass per line inside the JVM, so a file of any size is
parsed in parallel by whatever tasks hold its lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after a comma: an enclosure (doubled quotes inside) and whatever
# follows it up to the next comma, or else any run of non-comma characters.  A
# quote that is never closed encloses nothing.
# Possessive groups: a backtracking one needs stack for every character.
_FIELD = r'("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_csv_fields(line, skip_spaces: bool = False) -> Column:
    """Split a line at commas outside quotes; returns the raw fields, quotes kept.

    A line with no comma gives one field.  With ``skip_spaces`` the spaces
    before each field, the first included, are dropped.
    """
    pattern = (", *" if skip_spaces else ",") + _FIELD
    col = _col(line)
    # Prefixing a comma gives every field, the first included, a delimiter to match.
    prefixed = F.concat(F.lit(","), col)
    fields = F.regexp_extract_all(prefixed, F.lit(pattern), 1)
    return F.when(col.isNotNull(), fields)


def unquote_field(c) -> Column:
    """Remove enclosing quotes and turn doubled quotes inside into one."""
    col = _col(c)
    enclosed = col.rlike(r'^"(?:[^"]++|"")*+"$')
    inner = F.regexp_replace(F.regexp_extract(col, r'(?s)^"(.*)"$', 1), '""', '"')
    return F.when(enclosed, inner).otherwise(col)
