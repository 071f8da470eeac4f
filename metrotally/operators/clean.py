"""Cleaning of split ridership lines into typed daily records.

A ridership record is one file line with a real service date.  Lines may be
delivered more than once (whole blocks of a file repeated); each
``(file_name, line_no)`` counts once.  The cleaning itself is a narrow
projection; only the de-duplication shuffles, hash-partitioned on the
near-unique line key so no station or day can skew it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrotally.bands import BAND_COLUMNS
from metrotally.functions import (
    clean_key,
    count_to_bigint,
    lenient_int,
    parse_service_date,
    strip_quotes,
    strip_separators,
    trim_spaces,
    year_after,
)

LINE_KEY = ["file_name", "line_no"]
RECORD_COLUMNS = (
    ["file_name", "line_no", "file_year", "service_date", "station_no",
     "station_name", "direction"] + BAND_COLUMNS + ["total"]
)


def riders_of(bands=BAND_COLUMNS) -> Column:
    """Sum of the band counts of a record, NULL counted as 0."""
    total = F.lit(0).cast("bigint")
    for b in bands:
        total = total + F.coalesce(F.col(b), F.lit(0))
    return total


def typed_lines(lines: DataFrame, *more: str | Column, file_prefix: str = "ridership_") -> DataFrame:
    """Raw ridership lines as record columns, followed by the columns in ``more``.

    One expression over an array reads all counts of a line.  With one for each
    column, the code generated for a line is too long for the JVM to compile.
    """
    count_names = [*BAND_COLUMNS, "total"]
    counts = F.transform(F.array(*count_names), count_to_bigint)
    return lines.withColumn("_counts", counts).select(
        F.col("file_name"),
        F.col("line_no"),
        year_after(F.col("file_name"), file_prefix).alias("file_year"),
        parse_service_date(clean_key("service_date")).alias("service_date"),
        lenient_int(clean_key("station_no"), exponent=False).alias("station_no"),
        clean_key("station_name").alias("station_name"),
        clean_key("direction").alias("direction"),
        *[F.get("_counts", F.lit(i)).alias(name) for i, name in enumerate(count_names)],
        *more,
    )


def one_copy_per_line(rows: DataFrame, part: str | None = None) -> DataFrame:
    """Distinct lines of ``ridership_rows``, each with ``copies``, how often it was delivered.

    Copies are normally identical.  When they are not, the one with the most
    non-NULL columns counts, then the greatest by its columns in table order,
    so the choice never depends on partitioning or arrival order.  Lines with
    the same value of ``part``, a function of the line's key, come out together.
    """
    if part is not None:
        return _one_copy(rows, [part, *LINE_KEY], rows.repartition(part))
    return _one_copy(rows, LINE_KEY, rows.repartition(*LINE_KEY))


def _one_copy(rows: DataFrame, key: list[str], placed: DataFrame) -> DataFrame:
    payload = [c for c in rows.columns if c not in key]
    filled = sum(F.col(c).isNotNull().cast("int") for c in payload)
    best = F.max(F.struct(filled.alias("_filled"), *payload)).alias("_best")
    lines = placed.groupBy(*key).agg(best, F.count(F.lit(1)).alias("copies"))
    return lines.select(*key, *[F.col(f"_best.{c}").alias(c) for c in payload], "copies")


def clean_records(rows: DataFrame) -> DataFrame:
    """Records of ``ridership_rows``: one per distinct file line with a real date.

    The exchange that brings the copies of a line together also spreads the
    per-line expressions over all shuffle partitions, even when the input
    arrives as a few large splits.
    """
    return typed_lines(one_copy_per_line(rows)).where(F.col("service_date").isNotNull())


def line_outcomes(rows: DataFrame) -> DataFrame:
    """One row per distinct line: its record (NULL without a real date) and its copy count.

    Serves both the clean records and the count of left-out lines from one
    shuffle.
    """
    payload = [c for c in RECORD_COLUMNS if c not in LINE_KEY]
    record = F.when(F.col("service_date").isNotNull(), F.struct(*payload))
    return typed_lines(one_copy_per_line(rows), "copies").select(*LINE_KEY, record.alias("_record"), "copies")


def records_of(outcomes: DataFrame) -> DataFrame:
    """The clean records among ``line_outcomes``."""
    return outcomes.where(F.col("_record").isNotNull()).select(*LINE_KEY, "_record.*")


def left_out_counts(outcomes: DataFrame) -> DataFrame:
    """Lines left out of the records per file and reason: extra copies
    (``repeat``) and distinct lines without a real date (``bad_date``)."""
    per_file = outcomes.groupBy("file_name").agg(
        F.sum(F.col("copies") - 1).alias("repeat"),
        F.count(F.when(F.col("_record").isNull(), True)).alias("bad_date"),
    )
    return per_file.unpivot(["file_name"], ["repeat", "bad_date"], "reason", "lines")


def named_stations(records: DataFrame) -> DataFrame:
    """The records that name a station (station_no neither NULL nor 0)."""
    return records.where(F.col("station_no").isNotNull() & (F.col("station_no") != 0))


def station_records(rows: DataFrame) -> DataFrame:
    """Clean records that name a station."""
    return named_stations(clean_records(rows))


def load_transform(rows: DataFrame) -> DataFrame:
    """The yearly load's per-column cleaning, one output row per input row.

    Keys lose every quote and outer spaces; the station number becomes a
    lenient int; bands lose their grouping commas but stay text.
    """
    return rows.select(
        "file_name",
        "line_no",
        clean_key("service_date").alias("service_date"),
        lenient_int(clean_key("station_no"), exponent=False).alias("station_no"),
        clean_key("station_name").alias("station_name"),
        clean_key("direction").alias("direction"),
        *[strip_separators(b).alias(b) for b in BAND_COLUMNS],
    )


def strip_key_quotes(rows: DataFrame) -> DataFrame:
    """Key fields without any double quote; nothing else changes."""
    return rows.select(
        "file_name", "line_no",
        *[strip_quotes(c).alias(c) for c in ("service_date", "station_no", "station_name", "direction")],
    )


def trim_key_spaces(rows: DataFrame) -> DataFrame:
    """Key fields without leading and trailing ASCII spaces."""
    return rows.select(
        "file_name", "line_no",
        *[trim_spaces(c).alias(c) for c in ("service_date", "station_no", "station_name", "direction")],
    )


def strip_band_separators(rows: DataFrame) -> DataFrame:
    """Band fields without grouping commas, still text."""
    return rows.select("file_name", "line_no", *[strip_separators(b).alias(b) for b in BAND_COLUMNS])
