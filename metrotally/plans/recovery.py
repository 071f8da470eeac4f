"""Ridership records without a usable station number, given back to their station by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrotally.bands import BAND_COLUMNS
from metrotally.operators.clean import clean_records, riders_of
from metrotally.plans.markers import SUMMARY_TABLE, timeband_summary
from metrotally.plans.records_sql import CLEAN_RECORDS_SQL, RIDERS_SQL
from metrotally.plans.tables import VersionedTable
from metrotally.sources.tables import read_table
from metrotally.workspace import broadcast_if_small, job_folder, materialize

PADDING = " \t　"
UNNUMBERED = "station_no is null or station_no = 0"


def compared_names(names: DataFrame) -> DataFrame:
    """Add ``name`` to distinct station_name values: composed, without padding and one final ``역``; null if nothing is left."""
    composed = F.pandas_udf(lambda texts: texts.str.normalize("NFC"), "string")  # Spark has no function for it
    bare = F.regexp_replace(composed("station_name"), f"^[{PADDING}]+|[{PADDING}]+$", "")
    return names.withColumn("name", F.nullif(F.regexp_replace(bare, r"역\z", ""), F.lit("")))


def recover_numbers(records: DataFrame) -> DataFrame:
    """Add candidates and recovered_no to ``records`` (station_no, station_name).

    candidates counts the stations that bear a record's name in any spelling.
    Records without a number, or with 0, get that of the only candidate; a
    name that several stations share is never guessed.  All others keep
    theirs.  Only distinct pairs of number and name are compared.
    """
    pairs = materialize(records.where("station_name is not null").select("station_no", "station_name").distinct())
    names = compared_names(pairs.select("station_name").distinct())
    bearers = pairs.where(f"not ({UNNUMBERED})").join(names, "station_name").groupBy("name").agg(
        F.count_distinct("station_no").alias("candidates"), F.min("station_no").alias("_only"))
    known = materialize(names.join(bearers, "name").select("station_name", "candidates", "_only"))
    found = records.join(broadcast_if_small(known), "station_name", "left")
    only = F.when(F.expr(UNNUMBERED) & (F.col("candidates") == 1), F.col("_only"))
    return found.withColumns(
        {"candidates": F.coalesce("candidates", F.lit(0)), "recovered_no": F.coalesce(only, "station_no")}).drop("_only")


def station_number_recovery(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Every record without a station number, with the number its name leads to.

    Rebuilds the summary table behind the map with the recovered numbers, so
    that these riders count at their stations.
    """
    records = materialize(clean_records(read_table(spark, source_dir, "ridership_rows")).select(
        "file_name", "line_no", "station_no", "station_name", *BAND_COLUMNS))
    found = recover_numbers(records)
    table = VersionedTable(folder or job_folder(spark, "recovered_summary"), name=SUMMARY_TABLE)
    table.replace(spark, timeband_summary(found.withColumn("station_no", F.col("recovered_no"))))
    return found.where(UNNUMBERED).select(
        "file_name", "line_no", "station_name", F.nullif("recovered_no", F.lit(0)).alias("station_no"), "candidates",
        riders_of().alias("riders"))


STATION_NUMBER_RECOVERY_SQL = f"""
WITH named AS (
    SELECT *, regexp_replace(trim(nfc_normalize(station_name), '{PADDING}'), '역$', '') AS name FROM ({CLEAN_RECORDS_SQL})),
bearers AS (
    SELECT name, count(DISTINCT station_no) AS n, min(station_no) AS only_no
    FROM named WHERE station_no <> 0 AND name <> '' GROUP BY name)
SELECT file_name, line_no, station_name, CASE WHEN n = 1 THEN only_no END AS station_no,
       coalesce(n, 0) AS candidates, CAST({RIDERS_SQL} AS BIGINT) AS riders
FROM named LEFT JOIN bearers USING (name) WHERE station_no IS NULL OR station_no = 0
"""
