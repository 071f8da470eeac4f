"""Yearly ridership CSV files held as one row per physical line.

``ridership_lines`` keeps each file line as text.  The functions here split
lines into fields by position, as a database bulk load does: the header
line is skipped, blank lines give no row, missing trailing fields are NULL
and surplus fields are ignored (but flagged).  Splitting is one regex pass
per line inside the JVM, so any number of files parse in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrotally.bands import BAND_COLUMNS, KEY_COLUMNS
from metrotally.functions import split_csv_fields, unquote_field

POSITIONAL_COLUMNS = KEY_COLUMNS + BAND_COLUMNS
FIELD_COUNT = len(POSITIONAL_COLUMNS)


def line_text(col="line"):
    """Line text without its trailing carriage return."""
    return F.regexp_replace(F.col(col), "\r$", "")


def ridership_line_fields(lines: DataFrame) -> DataFrame:
    """Data lines (not line 1, not blank) with their raw fields, quotes kept."""
    text = line_text()
    return (
        lines.where((F.col("line_no") != 1) & (text != ""))
        .select("file_name", "line_no", split_csv_fields(text).alias("fields"))
    )


def header_counts(lines: DataFrame) -> DataFrame:
    """Field count of each file's header (line 1)."""
    return (
        lines.where(F.col("line_no") == 1)
        .groupBy("file_name")
        .agg(F.max(F.size(split_csv_fields(line_text()))).alias("header_count"))
    )


def positional_fields(lines: DataFrame) -> DataFrame:
    """The first 24 fields bound by position, unquoted; empty fields are NULL."""
    fields = ridership_line_fields(lines)
    cols = []
    for i, name in enumerate(POSITIONAL_COLUMNS):
        value = unquote_field(F.get(F.col("fields"), i))
        cols.append(F.when(value != "", value).alias(name))
    return fields.select("file_name", "line_no", *cols)


def lenient_line_check(lines: DataFrame) -> DataFrame:
    """Every data line with its field count, its header's field count and a ragged flag."""
    fields = ridership_line_fields(lines).select(
        "file_name", "line_no", F.size("fields").cast("int").alias("field_count")
    )
    return fields.join(header_counts(lines), "file_name", "left").select(
        "file_name", "line_no", "field_count",
        F.col("header_count").cast("int").alias("header_count"),
        ((F.col("field_count") < FIELD_COUNT)
         | F.coalesce(F.col("field_count") > F.col("header_count"), F.lit(False))).alias("malformed"),
    )
