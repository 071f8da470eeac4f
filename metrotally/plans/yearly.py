"""The yearly ridership load: CSV lines into a year-partitioned table.

Lines are parsed by position, cleaned during the load (keys unquoted and
trimmed, lenient station numbers, counts without commas or quotes) and
written into a table partitioned by year.  Loading a year replaces only
that year's partition, so reloading never doubles rows and never touches
other years.  The only shuffle gathers the rows of a year, so that files
follow the amount of data and not the number of tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrotally.bands import BAND_COLUMNS
from metrotally.functions import (
    clean_key,
    lenient_int,
    strip_quotes,
    strip_separators,
    unquote_field,
    year_after,
)
from metrotally.plans.records_sql import lenient_int_sql
from metrotally.plans.tables import YearTable
from metrotally.sources.ridership_csv import (
    POSITIONAL_COLUMNS,
    header_counts,
    lenient_line_check,
    positional_fields,
    ridership_line_fields,
)
from metrotally.sources.tables import read_table
from metrotally.workspace import broadcast_if_small, ensure_parallelism, job_folder

YEAR_TABLE_DDL = ", ".join(
    ["file_name string", "line_no bigint", "service_date string", "station_no int",
     "station_name string", "direction string"]
    + [f"{b} string" for b in BAND_COLUMNS]
    + ["malformed boolean", "year int"]
)
YEAR_TABLE_COLUMNS = (
    ["year", "file_name", "line_no", "service_date", "station_no", "station_name", "direction"]
    + BAND_COLUMNS + ["malformed"]
)


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, source_dir, "ridership_lines"))


def csv_load_positional(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ridership CSV lines as 24 text fields bound by position, uncleaned."""
    return positional_fields(_lines(spark, source_dir))


def csv_load_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each data line with its field count and a flag for ragged lines."""
    return lenient_line_check(_lines(spark, source_dir))


def load_flagged(lines: DataFrame) -> DataFrame:
    """Data lines bound by position and cleaned as the yearly load stores them.

    The ragged flag compares the field count of the same parse with the
    file's header count (a small per-file table), so lines are parsed once.
    """
    # One row per file: broadcast after a size check, so a large file's
    # lines are never shuffled on their (skewed) file name.
    headers = broadcast_if_small(header_counts(lines))
    fields = ridership_line_fields(lines).join(headers, "file_name", "left")
    n = F.size("fields")
    malformed = (n < len(POSITIONAL_COLUMNS)) | F.coalesce(n > F.col("header_count"), F.lit(False))
    raw = {}
    for i, name in enumerate(POSITIONAL_COLUMNS):
        value = unquote_field(F.get(F.col("fields"), i))
        raw[name] = F.when(value != "", value)
    return fields.select(
        year_after(F.col("file_name"), "subway_").alias("year"),
        "file_name", "line_no",
        clean_key(raw["service_date"]).alias("service_date"),
        lenient_int(clean_key(raw["station_no"]), exponent=False).alias("station_no"),
        clean_key(raw["station_name"]).alias("station_name"),
        clean_key(raw["direction"]).alias("direction"),
        *[strip_quotes(strip_separators(raw[b])).alias(b) for b in BAND_COLUMNS],
        malformed.alias("malformed"),
    )


def build_year_table(spark: SparkSession, source_dir: str, folder: str | None = None,
                     years: list[int] | None = None) -> YearTable:
    """Create the year table if missing and load the given years (all by default)."""
    root = (folder or job_folder(spark, "ridership_years")).rstrip("/")
    table = YearTable(f"{root}/table")
    table.create_if_missing(spark, YEAR_TABLE_DDL)
    load_into(spark, table, _lines(spark, source_dir), years)
    return table


def load_into(spark: SparkSession, table: YearTable, lines: DataFrame,
              years: list[int] | None = None) -> DataFrame:
    """Load the lines of ``years`` (every year when None) into ``table``.

    Rows written per year are counted while writing and kept as a report
    beside the table (``reports/load-<n>``); the report is returned.
    """
    of_file = year_after(F.col("file_name"), "subway_")
    if years is not None:
        lines = lines.where(of_file.isin([int(y) for y in years]))
    found = [row[0] for row in lines.select(of_file).distinct().collect()]
    written = table.load_years(spark, load_flagged(lines), found)
    table.loads += 1
    report = f"{table.folder.rsplit('/', 1)[0]}/reports/load-{table.loads}"
    spark.createDataFrame(list(written.items()), "year int, rows_written long").coalesce(1).write.mode(
        "overwrite").parquet(report)
    return spark.read.parquet(report)


def yearly_ridership_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every yearly file into the year-partitioned table and return the table."""
    table = build_year_table(spark, source_dir)
    return table.read(spark).select(*YEAR_TABLE_COLUMNS)


def year_partition_reload(spark: SparkSession, source_dir: str, year: int = 2016) -> DataFrame:
    """Load all years, then ``year`` again twice; rows per year (no year doubles)."""
    table = build_year_table(spark, source_dir)
    lines = _lines(spark, source_dir)
    load_into(spark, table, lines, [year])
    load_into(spark, table, lines, [year])
    return table.row_counts(spark)


def truncate_year(spark: SparkSession, source_dir: str, year: int = 2015) -> DataFrame:
    """Load all years, then empty ``year``; rows per year that still has rows."""
    table = build_year_table(spark, source_dir)
    table.truncate_year(spark, year)
    return table.row_counts(spark)


def drop_year(spark: SparkSession, source_dir: str, year: int = 2015) -> DataFrame:
    """Load all years, then drop ``year`` and its partition; rows per remaining year."""
    table = build_year_table(spark, source_dir)
    table.drop_year(spark, year)
    return table.row_counts(spark)


# ---------------------------------------------------------------------------
# Reference SQL.  DuckDB's regular expressions lack look-ahead, so an
# enclosed field is recognised by its quotes alone.

_FIELDS_SQL = (
    "regexp_extract_all(',' || regexp_replace(line, '\\r$', ''), "
    "',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1)"
)


def _unquoted(i: int) -> str:
    f = f"fields[{i + 1}]"
    return (
        f"CASE WHEN regexp_full_match({f}, '\"(?:[^\"]|\"\")*\"') "
        f"THEN replace(substring({f}, 2, length({f}) - 2), '\"\"', '\"') ELSE {f} END"
    )


def _field(i: int) -> str:
    return f"nullif({_unquoted(i)}, '')"


DATA_LINES_SQL = f"""
SELECT file_name, line_no, {_FIELDS_SQL} AS fields
FROM ridership_lines
WHERE line_no <> 1 AND regexp_replace(line, '\\r$', '') <> ''
"""

HEADER_COUNTS_SQL = f"""
SELECT file_name, max(len({_FIELDS_SQL})) AS header_count
FROM ridership_lines WHERE line_no = 1 GROUP BY file_name
"""

CSV_LOAD_POSITIONAL_SQL = f"""
SELECT file_name, line_no,
       {", ".join(f"{_field(i)} AS {c}" for i, c in enumerate(POSITIONAL_COLUMNS))}
FROM ({DATA_LINES_SQL})
"""

CSV_LOAD_LENIENT_SQL = f"""
SELECT d.file_name, d.line_no, CAST(len(d.fields) AS INTEGER) AS field_count,
       CAST(h.header_count AS INTEGER) AS header_count,
       len(d.fields) < 24 OR coalesce(len(d.fields) > h.header_count, false) AS malformed
FROM ({DATA_LINES_SQL}) d LEFT JOIN ({HEADER_COUNTS_SQL}) h USING (file_name)
"""


def _clean(expr: str) -> str:
    return f"trim(replace({expr}, '\"', ''), ' ')"


YEARLY_RIDERSHIP_LOAD_SQL = f"""
SELECT TRY_CAST(regexp_extract(d.file_name, 'subway_([0-9]{{4}})', 1) AS INTEGER) AS year,
       d.file_name, d.line_no,
       {_clean(_field(0))} AS service_date,
       {lenient_int_sql(_clean(_field(1)))} AS station_no,
       {_clean(_field(2))} AS station_name,
       {_clean(_field(3))} AS direction,
       {", ".join(f"replace(replace({_field(i + 4)}, ',', ''), '\"', '') AS {b}" for i, b in enumerate(BAND_COLUMNS))},
       len(d.fields) < 24 OR coalesce(len(d.fields) > h.header_count, false) AS malformed
FROM ({DATA_LINES_SQL}) d LEFT JOIN ({HEADER_COUNTS_SQL}) h USING (file_name)
"""

YEAR_ROW_COUNTS_SQL = f"""
SELECT year, count(*) AS row_count FROM ({YEARLY_RIDERSHIP_LOAD_SQL}) GROUP BY year
"""

YEAR_PARTITION_RELOAD_SQL = YEAR_ROW_COUNTS_SQL

TRUNCATE_YEAR_SQL = f"SELECT * FROM ({YEAR_ROW_COUNTS_SQL}) WHERE year <> 2015"

DROP_YEAR_SQL = TRUNCATE_YEAR_SQL
