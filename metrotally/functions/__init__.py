"""Column expressions built only from Spark's built-in functions.

They stay inside whole-stage code generation: no Python runs per row.
"""

from metrotally.functions.text import (
    strip_quotes,
    trim_spaces,
    strip_separators,
    strip_padding,
    clean_key,
    null_if_token,
    NULL_TOKENS,
)
from metrotally.functions.numbers import (
    leading_number,
    lenient_int,
    count_to_bigint,
    is_grouped_integer,
    is_grouped_decimal,
    is_boolean_text,
    grouped_to_bigint,
    grouped_to_double,
)
from metrotally.functions.dates import parse_service_date, year_after
from metrotally.functions.csvfields import split_csv_fields, unquote_field

__all__ = [
    "strip_quotes", "trim_spaces", "strip_separators", "strip_padding",
    "clean_key", "null_if_token", "NULL_TOKENS", "leading_number",
    "lenient_int", "count_to_bigint", "is_grouped_integer",
    "is_grouped_decimal", "is_boolean_text", "grouped_to_bigint",
    "grouped_to_double", "parse_service_date", "year_after",
    "split_csv_fields", "unquote_field",
]
