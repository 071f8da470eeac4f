"""Streaming ingestion, running daily totals and late-record dropping.

Lines may arrive in any batch and more than once, and a later copy of a line
may be better than the one already counted.  The lines of a file are therefore
kept in parts of ``PART_LINES`` line numbers, each holding the best copy so far
of every line.  A batch merges its lines into the parts it touches and derives
only their share of the result anew, with the rules of the batch cleaning.

A merged part is a new version, written next to the earlier ones.  A batch
reads the versions from before it, so one that breaks off can run again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metrotally.functions import clean_key, parse_service_date, year_after
from metrotally.operators.clean import RECORD_COLUMNS, named_stations, one_copy_per_line, riders_of, typed_lines
from metrotally.plans.records_sql import CLEAN_RECORDS_SQL, RIDERS_SQL, STATION_RECORDS_SQL
from metrotally.plans.tables import read_if_exists
from metrotally.sources.tables import TABLES
from metrotally.workspace import broadcast_if_small, job_folder

PART_LINES = 1 << 16
DAY_KEYS = ["station_no", "service_date", "direction"]
NO_YEAR = "__HIVE_DEFAULT_PARTITION__"


def stream_rows(spark: SparkSession, source_dir: str, name: str = "ridership_rows",
                files_per_batch: int | None = None) -> DataFrame:
    """The raw table in ``source_dir`` as a stream, whether it is one file or a folder of part files."""
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source_dir}/{name}*.parquet")


def run_batches(rows: DataFrame, out: str, apply: Callable[[DataFrame, int], None]) -> None:
    """Hand every new batch of ``rows`` to ``apply``, from the progress saved in ``out`` on."""
    rows.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(apply).trigger(
        availableNow=True).start().awaitTermination()


def merged_lines(batch: DataFrame, batch_id: int, out: str) -> DataFrame:
    """Merge the raw lines of ``batch`` into the parts they belong to; returns these parts' lines.

    ``out/parts`` says which version of a part each batch left.
    """
    spark = batch.sparkSession
    place = F.xxhash64("file_name", F.floor(F.col("line_no") / PART_LINES))
    lines = batch.withColumn("part", place)
    versions = read_if_exists(spark, f"{out}/parts")
    if versions is not None:
        latest = versions.where(F.col("version") < batch_id).groupBy("part").agg(F.max("version").alias("version"))
        # A row for each part that the batch touches comes to the Spark driver, to read these parts only.
        touched = latest.join(lines.select("part").distinct(), "part").collect()
        if touched:
            paths = [f"{out}/lines/version={r.version}/part={r.part}" for r in touched]
            earlier = spark.read.schema(f"{TABLES['ridership_rows']}, version bigint, part bigint").option(
                "basePath", f"{out}/lines").parquet(*paths)
            lines = lines.unionByName(earlier.drop("version"))
    one_copy_per_line(lines, "part").drop("copies").write.mode("overwrite").partitionBy("part").parquet(
        f"{out}/lines/version={batch_id}")
    return spark.read.schema(f"{TABLES['ridership_rows']}, part bigint").parquet(f"{out}/lines/version={batch_id}")


def keep_by_part(spark: SparkSession, rows: DataFrame, out: str, derive: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Keep ``derive(clean records)`` of all lines ever streamed, partitioned by file year and part; returns the table.

    ``derive`` gets records with their ``part`` and returns rows with
    ``file_year`` and ``part``, each from records of that part alone.
    """

    def derived(lines: DataFrame) -> DataFrame:
        return derive(typed_lines(lines, "part").where(F.col("service_date").isNotNull()))

    schema = derived(spark.createDataFrame([], f"{TABLES['ridership_rows']}, part bigint")).schema

    def apply(batch: DataFrame, batch_id: int) -> None:
        lines = merged_lines(batch, batch_id, out)
        dated = parse_service_date(clean_key("service_date")).isNotNull()
        parts = lines.groupBy("part", year_after(F.col("file_name"), "ridership_").alias("file_year")).agg(F.max(dated).alias("filled"))
        derived(lines).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "file_year", "part").parquet(f"{out}/table")
        parts.write.mode("overwrite").parquet(f"{out}/parts/version={batch_id}")
        # Overwriting by partition leaves those that have no rows any more.
        for r in batch.sparkSession.read.parquet(f"{out}/parts/version={batch_id}").where("not filled").collect():
            year = NO_YEAR if r.file_year is None else r.file_year
            none = batch.sparkSession.createDataFrame([], StructType([f for f in schema if f.name not in ("file_year", "part")]))
            none.write.mode("overwrite").parquet(f"{out}/table/file_year={year}/part={r.part}")

    run_batches(rows, out, apply)
    if read_if_exists(spark, f"{out}/table") is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out}/table")


def ridership_stream_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Ingest ridership lines as a stream into the clean year table; returns the table."""
    rows = stream_rows(spark, source_dir, files_per_batch=files_per_batch)
    out = out_dir or job_folder(spark, "stream_ingest")
    return keep_by_part(spark, rows, out, lambda records: records).select(*RECORD_COLUMNS)


def daily_totals(records: DataFrame) -> DataFrame:
    """Riders and records per station, date and direction of each part."""
    return named_stations(records).groupBy("file_year", "part", *DAY_KEYS).agg(
        F.sum(riders_of()).alias("riders"), F.count(F.lit(1)).alias("records"))


def stream_daily_totals(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Maintain daily riders per station and direction from a stream of lines.

    Totals are kept per part of a file and added up on reading.
    """
    rows = stream_rows(spark, source_dir, files_per_batch=files_per_batch)
    out = out_dir or job_folder(spark, "stream_daily_totals")
    return keep_by_part(spark, rows, out, daily_totals).groupBy(*DAY_KEYS).agg(
        F.sum("riders").alias("riders"), F.sum("records").alias("records"))


def stream_late_drop(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                     files_per_batch: int | None = None, max_lag_days: int = 7) -> DataFrame:
    """Daily riders per station and direction over the streamed records that are not late.

    Late means dated over ``max_lag_days`` before the latest date of the
    file's earlier lines.  Each part keeps that date within itself, and the
    latest dates of the parts before it join in on reading, so a better copy
    of an early line also counts for all later ones.  Late records are written
    to ``dropped`` as the report.
    """
    out = out_dir or job_folder(spark, "stream_late_drop")
    before = Window.partitionBy("part").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    kept = keep_by_part(spark, stream_rows(spark, source_dir, files_per_batch=files_per_batch), out, lambda records: records.select(
        "file_year", "part", "file_name", "line_no", *DAY_KEYS, riders_of().alias("riders"), F.max("service_date").over(before).alias("earlier")))
    parts = kept.groupBy("file_name", "part").agg(F.min("line_no").alias("first"), F.max("service_date").alias("latest"))
    in_file = Window.partitionBy("file_name").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    reached = broadcast_if_small(parts.select("part", F.max("latest").over(in_file).alias("reached")))
    lag = F.datediff(F.greatest("earlier", "reached"), "service_date")
    flagged = kept.join(reached, "part").withColumn("late", F.coalesce(lag > max_lag_days, F.lit(False)))
    flagged.where("late").select("file_name", "line_no", *DAY_KEYS, "riders").write.mode("overwrite").parquet(f"{out}/dropped")
    return named_stations(flagged.where("not late")).groupBy(*DAY_KEYS).agg(
        F.sum("riders").alias("riders"), F.count(F.lit(1)).alias("records"))


# Reference SQL: the streams end with the batch results over the same table.
RIDERSHIP_STREAM_INGEST_SQL = CLEAN_RECORDS_SQL

STREAM_DAILY_TOTALS_SQL = f"""
SELECT station_no, service_date, direction,
       CAST(sum({RIDERS_SQL}) AS BIGINT) AS riders, count(*) AS records
FROM ({STATION_RECORDS_SQL})
GROUP BY station_no, service_date, direction
"""

STREAM_LATE_DROP_SQL = f"""
WITH r AS (
  SELECT *, max(service_date) OVER (PARTITION BY file_name ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM ({CLEAN_RECORDS_SQL}))
SELECT station_no, service_date, direction,
       CAST(sum({RIDERS_SQL}) AS BIGINT) AS riders, count(*) AS records
FROM r
WHERE station_no IS NOT NULL AND station_no <> 0
  AND NOT coalesce(datediff('day', service_date, prior_max) > 7, false)
GROUP BY station_no, service_date, direction
"""
