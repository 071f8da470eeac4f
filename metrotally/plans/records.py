"""Jobs over the split ridership lines (``ridership_rows``).

Cleaning, quality control and the per-line column operations of the yearly
load.  Per-row operations are narrow projections of the scan; the only
shuffles are the de-duplication of repeated lines (hash-partitioned on the
near-unique line key) and the aggregations of the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrotally.bands import BAND_COLUMNS
from metrotally.functions import leading_number, lenient_int, year_after
from metrotally.functions.text import strip_quotes as strip_quotes_expr
from metrotally.functions.text import strip_separators as strip_separators_expr
from metrotally.operators.clean import (
    RECORD_COLUMNS,
    clean_records,
    left_out_counts,
    line_outcomes,
    load_transform as load_transform_op,
    one_copy_per_line,
    records_of,
    riders_of,
    strip_band_separators,
    strip_key_quotes,
    trim_key_spaces,
    typed_lines,
)
from metrotally.operators.indexing import dense_index as dense_index_op, prefixed_id as prefixed_id_op
from metrotally.operators.reshape import unpivot_bands as unpivot_bands_op
from metrotally.operators.sequence import prior_max
from metrotally.plans.records_sql import (
    BAND_STRUCTS_SQL,
    CHOSEN_LINES_SQL,
    CLEAN_RECORDS_SQL,
    LEADING_NUMBER_SQL,
    RIDERS_SQL,
    TYPED_SELECT_SQL,
    lenient_int_sql,
)
from metrotally.sources.tables import read_table
from metrotally.workspace import ensure_parallelism, job_folder, materialize

MARKER_PREFIX = "subway-"
RECORD_ORDER_NAMES = ["service_date", "station_no", "direction", "file_name", "line_no"]


def _rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "ridership_rows")


def _spread_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows for per-row jobs, spread over all cores when the scan yields few splits."""
    return ensure_parallelism(_rows(spark, source_dir))


def record_order():
    """The stated total order of records: date, station, direction (NULLs first), line."""
    return [F.col(c).asc_nulls_first() for c in RECORD_ORDER_NAMES]


# ---------------------------------------------------------------------------
# Clean records table


def write_clean_records(records: DataFrame, path: str) -> None:
    """Write records partitioned by file year, replacing any earlier table.

    Gathering a year's records first keeps the number of files in line with
    the amount of data, not with the number of tasks.
    """
    records.hint("rebalance", F.col("file_year")).write.mode("overwrite").partitionBy("file_year").parquet(path)


def ridership_clean(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed daily records per station and direction, one per distinct file line.

    Writes the records partitioned by ``file_year`` (a rerun replaces them
    with the same table) and the count of left-out lines per file and reason,
    and returns the written records.
    """
    out = out_dir or job_folder(spark, "ridership_clean")
    # One shuffle and one checkpoint feed both the records and the report.
    outcomes = materialize(line_outcomes(_rows(spark, source_dir)))
    write_clean_records(records_of(outcomes), f"{out}/records")
    left_out_counts(outcomes).write.mode("overwrite").parquet(f"{out}/left_out")
    return spark.read.parquet(f"{out}/records").select(*RECORD_COLUMNS)


RIDERSHIP_CLEAN_SQL = CLEAN_RECORDS_SQL


def ridership_history_build(spark: SparkSession, source_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """All years of clean records stacked in one table partitioned by year.

    Keeps the published row total of the older files next to the band sum.
    """
    out = out_dir or job_folder(spark, "ridership_history")
    records = clean_records(_rows(spark, source_dir)).where(F.col("station_no").isNotNull())
    history = records.select(
        F.col("file_year").alias("year"), "file_name", "line_no", "service_date",
        "station_no", "direction", riders_of().alias("riders_day"),
        F.col("total").alias("total_published"),
    )
    history.hint("rebalance", F.col("year")).write.mode("overwrite").partitionBy("year").parquet(out)
    return spark.read.parquet(out).select(
        "year", "file_name", "line_no", "service_date", "station_no", "direction",
        "riders_day", "total_published",
    )


RIDERSHIP_HISTORY_BUILD_SQL = f"""
SELECT file_year AS year, file_name, line_no, service_date, station_no, direction,
       CAST({RIDERS_SQL} AS BIGINT) AS riders_day, total AS total_published
FROM ({CLEAN_RECORDS_SQL}) WHERE station_no IS NOT NULL
"""


# ---------------------------------------------------------------------------
# Quality control


def duplicate_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines delivered more than once, with their copy count and whether all copies agree."""
    rows = _rows(spark, source_dir)
    # Group by every column first (NULLs group together), then per line.  Both
    # groupings are clustered by the line key, so one exchange serves both.
    spread = rows.repartition("file_name", "line_no")
    variants = spread.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        variants.groupBy("file_name", "line_no")
        .agg(F.sum("_n").alias("copies"), (F.count(F.lit(1)) == 1).alias("identical"))
        .where(F.col("copies") > 1)
    )


DUPLICATE_LINE_REPORT_SQL = """
SELECT file_name, line_no, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM (SELECT *, count(*) AS n FROM ridership_rows GROUP BY ALL)
GROUP BY file_name, line_no HAVING sum(n) > 1
"""


def ridership_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file: lines, repeats, unusable dates, missing stations and missing counts.

    One shuffle on the line key gives every distinct line with its copy
    count and chosen record; the per-file counts are a map-side-combined
    aggregate of that.
    """
    outcomes = line_outcomes(_rows(spark, source_dir))
    kept = F.col("_record").isNotNull()
    station = F.col("_record.station_no")
    missing = sum(F.col(f"_record.{b}").isNull().cast("bigint") for b in BAND_COLUMNS)
    per_file = outcomes.groupBy("file_name").agg(
        F.sum("copies").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count(F.when(kept, True)).alias("records"),
        F.count(F.when(kept & (station.isNull() | (station == 0)), True)).alias("no_station"),
        F.coalesce(F.sum(F.when(kept, missing)), F.lit(0).cast("bigint")).alias("missing_cells"),
    )
    return per_file.select(
        "file_name", "lines", "distinct_lines", "records",
        (F.col("distinct_lines") - F.col("records")).alias("bad_date"),
        "no_station", "missing_cells",
    )


_MISSING_SQL = " + ".join(f"CAST({b} IS NULL AS BIGINT)" for b in BAND_COLUMNS)

RIDERSHIP_QUALITY_REPORT_SQL = f"""
WITH l AS (SELECT file_name, count(*) AS lines, count(DISTINCT line_no) AS distinct_lines
           FROM ridership_rows GROUP BY 1),
r AS (SELECT file_name, count(*) AS records,
             count(*) FILTER (WHERE station_no IS NULL OR station_no = 0) AS no_station,
             CAST(sum({_MISSING_SQL}) AS BIGINT) AS missing_cells
      FROM ({CLEAN_RECORDS_SQL}) GROUP BY 1)
SELECT l.file_name, l.lines, l.distinct_lines, coalesce(r.records, 0) AS records,
       l.distinct_lines - coalesce(r.records, 0) AS bad_date,
       coalesce(r.no_station, 0) AS no_station, coalesce(r.missing_cells, 0) AS missing_cells
FROM l LEFT JOIN r USING (file_name)
"""


def _bad_count(c: str):
    """True when a count field holds text that is neither a number nor a missing marker."""
    text = F.trim(strip_quotes_expr(strip_separators_expr(F.col(c))))
    return (text != "") & ~text.rlike(r"^[0-9]+$") & ~text.isin("NA", "NULL")


def quarantine_split(rows: DataFrame) -> DataFrame:
    """Every distinct line with the first reason it cannot be used (NULL when usable).

    Tests in order: ``bad_date`` (no real service date), ``no_station``
    (station number NULL or 0), ``bad_count`` (a band or total holding text
    that is neither digits nor a missing marker).  The copy of a repeated
    line is chosen as in ``clean_records``.
    """
    any_bad_count = F.lit(False)
    for c in BAND_COLUMNS + ["total"]:
        any_bad_count = any_bad_count | F.coalesce(_bad_count(c), F.lit(False))
    typed = typed_lines(
        one_copy_per_line(rows), F.col("service_date").alias("raw_date"),
        F.col("station_no").alias("raw_station"), any_bad_count.alias("bad_count"),
    )
    reason = (
        F.when(F.col("service_date").isNull(), "bad_date")
        .when(F.col("station_no").isNull() | (F.col("station_no") == 0), "no_station")
        .when(F.col("bad_count"), "bad_count")
    )
    return typed.select(
        "file_name", "line_no", F.col("raw_date").alias("service_date"),
        F.col("raw_station").alias("station_no"), reason.alias("reason"),
        *[F.col(c).alias(f"_rec_{c}") for c in RECORD_COLUMNS if c not in ("file_name", "line_no")],
    )


QUARANTINE_COLUMNS = ["file_name", "line_no", "service_date", "station_no", "reason"]


def quarantine_bad_rows(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set aside unusable lines, each with one reason; usable lines go on as records.

    One shuffle classifies every distinct line; the result is checkpointed
    and feeds both the quarantine table and the clean records of the
    passing lines.  Returns the quarantined lines.
    """
    out = out_dir or job_folder(spark, "quarantine")
    split = materialize(quarantine_split(_rows(spark, source_dir)))
    split.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS) \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    payload = [c for c in RECORD_COLUMNS if c not in ("file_name", "line_no")]
    passed = split.where(F.col("reason").isNull()).select(
        "file_name", "line_no", *[F.col(f"_rec_{c}").alias(c) for c in payload]
    )
    write_clean_records(passed, f"{out}/passed")
    return spark.read.parquet(f"{out}/quarantine").select(*QUARANTINE_COLUMNS)


def _bad_count_sql(c: str) -> str:
    t = f"trim(replace(replace({c}, ',', ''), '\"', ''), ' ')"
    return f"coalesce({t} <> '' AND NOT regexp_full_match({t}, '[0-9]+') AND {t} NOT IN ('NA', 'NULL'), false)"


QUARANTINE_BAD_ROWS_SQL = f"""
WITH t AS (
  SELECT {TYPED_SELECT_SQL}, l.service_date AS raw_date, l.station_no AS raw_station,
         ({" OR ".join(_bad_count_sql(f"l.{c}") for c in BAND_COLUMNS + ["total"])}) AS bad_count
  FROM ({CHOSEN_LINES_SQL}) AS l)
SELECT file_name, line_no, raw_date AS service_date, raw_station AS station_no,
       CASE WHEN service_date IS NULL THEN 'bad_date'
            WHEN station_no IS NULL OR station_no = 0 THEN 'no_station'
            WHEN bad_count THEN 'bad_count' END AS reason
FROM t
WHERE service_date IS NULL OR station_no IS NULL OR station_no = 0 OR bad_count
"""


def late_row_report(spark: SparkSession, source_dir: str, max_lag_days: int = 7) -> DataFrame:
    """Records that arrive late in their file.

    Late means dated over ``max_lag_days`` before the latest date of the
    file's earlier lines, or dated in another year than the file.
    """
    # The running maximum reads the records twice (within blocks and per
    # block); a slim written copy keeps the cleaning to one pass.
    records = materialize(clean_records(_rows(spark, source_dir)).select(
        "file_name", "line_no", "file_year", "service_date"
    ))
    with_prior = prior_max(records, "file_name", "line_no", "service_date", "prior_max")
    lag = F.datediff("prior_max", "service_date")
    other_year = F.year("service_date") != F.col("file_year")
    return (
        with_prior.select(
            "file_name", "line_no", "service_date", "prior_max",
            lag.alias("lag_days"), other_year.alias("other_year"),
        )
        .where((F.col("lag_days") > max_lag_days) | F.col("other_year"))
    )


LATE_ROW_REPORT_SQL = f"""
SELECT * FROM (
  SELECT file_name, line_no, service_date, prior_max,
         CAST(datediff('day', service_date, prior_max) AS INTEGER) AS lag_days,
         year(service_date) <> file_year AS other_year
  FROM (SELECT *, max(service_date) OVER (PARTITION BY file_name ORDER BY line_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
        FROM ({CLEAN_RECORDS_SQL}))
) WHERE lag_days > 7 OR other_year
"""


# ---------------------------------------------------------------------------
# Column operations of the yearly load, one output row per input row

_KEYS = ["service_date", "station_no", "station_name", "direction"]


def load_transform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unquote and trim keys, lenient station numbers, commas out of counts."""
    return load_transform_op(_spread_rows(spark, source_dir))


LOAD_TRANSFORM_SQL = f"""
SELECT file_name, line_no,
       trim(replace(service_date, '"', ''), ' ') AS service_date,
       {lenient_int_sql("trim(replace(station_no, '\"', ''), ' ')")} AS station_no,
       trim(replace(station_name, '"', ''), ' ') AS station_name,
       trim(replace(direction, '"', ''), ' ') AS direction,
       {", ".join(f"replace({b}, ',', '') AS {b}" for b in BAND_COLUMNS)}
FROM ridership_rows
"""


def update_columns(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the load-transformed lines by file year, then take the quotes out of their bands.

    Only years that hold such quotes are written again, each in full before
    the table points at it, so a failed run leaves the earlier rows readable.
    Every task writes the lines it read to their years; no line is shuffled.
    The files of replaced years go at the end, since only this job read them.
    """
    from metrotally.plans.tables import VersionedTable

    loaded = load_transform_op(_spread_rows(spark, source_dir))
    year = F.coalesce(year_after(F.col("file_name"), "subway_"), F.lit(0))
    table = VersionedTable(out_dir or job_folder(spark, "loaded_lines"))
    table.replace(spark, loaded.withColumn("file_year", year), ["file_year"])
    table.update(spark, {band: strip_quotes_expr(band) for band in BAND_COLUMNS})
    table.remove_replaced(spark, after_seconds=0)
    return table.read(spark).select(*loaded.columns)


UPDATE_COLUMNS_SQL = f"""
SELECT file_name, line_no,
       trim(replace(service_date, '"', ''), ' ') AS service_date,
       {lenient_int_sql("trim(replace(station_no, '\"', ''), ' ')")} AS station_no,
       trim(replace(station_name, '"', ''), ' ') AS station_name,
       trim(replace(direction, '"', ''), ' ') AS direction,
       {", ".join(f"replace(replace({b}, ',', ''), '\"', '') AS {b}" for b in BAND_COLUMNS)}
FROM ridership_rows
"""


def strip_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key fields without any double quote."""
    return strip_key_quotes(_spread_rows(spark, source_dir))


STRIP_QUOTES_SQL = f"""
SELECT file_name, line_no, {", ".join(f"replace({c}, '\"', '') AS {c}" for c in _KEYS)}
FROM ridership_rows
"""


def trim_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key fields without leading and trailing ASCII spaces."""
    return trim_key_spaces(_spread_rows(spark, source_dir))


TRIM_SPACES_SQL = f"""
SELECT file_name, line_no, {", ".join(f"trim({c}, ' ') AS {c}" for c in _KEYS)}
FROM ridership_rows
"""


def strip_separators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Band fields without grouping commas, still text."""
    return strip_band_separators(_spread_rows(spark, source_dir))


STRIP_SEPARATORS_SQL = f"""
SELECT file_name, line_no, {", ".join(f"replace({b}, ',', '') AS {b}" for b in BAND_COLUMNS)}
FROM ridership_rows
"""


def truthy_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service dates whose text counts as true: a present, non-zero leading number."""
    rows = _spread_rows(spark, source_dir)
    return rows.where(leading_number("service_date") != 0).select("service_date")


TRUTHY_FILTER_SQL = f"""
SELECT service_date FROM ridership_rows
WHERE service_date IS NOT NULL
  AND coalesce(TRY_CAST(regexp_extract(service_date, '{LEADING_NUMBER_SQL}', 1) AS DOUBLE), 0) <> 0
"""


def lenient_int_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw station-number text stored in an int column without failing."""
    rows = _spread_rows(spark, source_dir)
    return rows.select(
        "file_name", "line_no", F.col("station_no").alias("station_no_text"),
        lenient_int("station_no").alias("station_no"),
    )


LENIENT_INT_SQL = f"""
SELECT file_name, line_no, station_no AS station_no_text, {lenient_int_sql("station_no")} AS station_no
FROM ridership_rows
"""


# ---------------------------------------------------------------------------
# Record-level outputs


def unpivot_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each record's 20 band columns as one row per band, NULL counts kept."""
    records = clean_records(_rows(spark, source_dir))
    keys = ["file_name", "line_no", "service_date", "station_no", "station_name", "direction"]
    return unpivot_bands_op(records.select(*keys, *BAND_COLUMNS), keys).select(
        "file_name", "line_no", "band", "service_date", "station_no", "station_name",
        "direction", "riders",
    )


UNPIVOT_BANDS_SQL = f"""
SELECT file_name, line_no, s.band AS band, service_date, station_no, station_name, direction,
       s.riders AS riders
FROM (SELECT *, unnest({BAND_STRUCTS_SQL}) AS s FROM ({CLEAN_RECORDS_SQL}))
"""

_ORDERED_SQL = (
    "service_date, station_no NULLS FIRST, direction NULLS FIRST, file_name, line_no"
)


def first_row(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first clean record in the stated order, or no row."""
    records = clean_records(_rows(spark, source_dir))
    return records.orderBy(*record_order()).limit(1).select(
        "file_name", "line_no", "service_date", "station_no", "direction"
    )


FIRST_ROW_SQL = f"""
SELECT file_name, line_no, service_date, station_no, direction
FROM ({CLEAN_RECORDS_SQL}) ORDER BY {_ORDERED_SQL} LIMIT 1
"""


def dense_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean records numbered 0 to n-1 in the stated total order."""
    records = clean_records(_rows(spark, source_dir)).select(
        "file_name", "line_no", "service_date", "station_no", "direction"
    )
    return dense_index_op(records, record_order(), "idx").select(
        "idx", "file_name", "line_no", "service_date", "station_no", "direction"
    )


DENSE_INDEX_SQL = f"""
SELECT row_number() OVER (ORDER BY {_ORDERED_SQL}) - 1 AS idx,
       file_name, line_no, service_date, station_no, direction
FROM ({CLEAN_RECORDS_SQL})
"""


def prefixed_id(spark: SparkSession, source_dir: str, prefix: str = MARKER_PREFIX) -> DataFrame:
    """Every split line with a text id: ``prefix`` and its position in file and line order."""
    rows = _rows(spark, source_dir).select("file_name", "line_no")
    numbered = dense_index_op(rows, [F.col("file_name"), F.col("line_no")], "_idx")
    return numbered.select(prefixed_id_op("_idx", prefix).alias("id"), "file_name", "line_no")


PREFIXED_ID_SQL = """
SELECT 'subway-' || CAST(row_number() OVER (ORDER BY file_name, line_no) - 1 AS VARCHAR) AS id,
       file_name, line_no
FROM ridership_rows
"""


_APPEND_COLUMNS = ["file_name", "line_no", "service_date", "station_no", "direction"] + BAND_COLUMNS


def bulk_append(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the clean records to a table in batches of one file; returns the whole table.

    A file that is delivered again replaces its own batch, so a repeated
    append changes nothing, and batches of other files stay.  ``batch_no`` is
    the 1-based position of a record's file among all files in the table.
    """
    from metrotally.plans.tables import append_batches, batch_numbers

    out = out_dir or job_folder(spark, "appended_records")
    records = clean_records(_rows(spark, source_dir)).select(*_APPEND_COLUMNS)
    append_batches(records, out, "file_name")
    return batch_numbers(spark.read.schema(records.schema).parquet(out), "file_name", "batch_no").select("batch_no", *_APPEND_COLUMNS)


BULK_APPEND_SQL = f"""
SELECT CAST(dense_rank() OVER (ORDER BY file_name) AS INTEGER) AS batch_no,
       {", ".join(_APPEND_COLUMNS)}
FROM ({CLEAN_RECORDS_SQL})
"""


def append_with_keys(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Give each clean record a generated key while appending files in turn.

    Keys continue from the largest key already stored (1 for an empty
    table), in file and line order.
    """
    from metrotally.plans.tables import append_keyed

    out = out_dir or job_folder(spark, "keyed_records")
    records = clean_records(_rows(spark, source_dir)).select("file_name", "line_no")
    append_keyed(spark, records, out, [F.col("file_name"), F.col("line_no")], "record_id")
    return spark.read.parquet(out).select("record_id", "file_name", "line_no")


APPEND_WITH_KEYS_SQL = f"""
SELECT row_number() OVER (ORDER BY file_name, line_no) AS record_id, file_name, line_no
FROM ({CLEAN_RECORDS_SQL})
"""
