"""Approximate statistics computed in one pass with mergeable sketches.

Each aggregate keeps a fixed-size sketch per group (HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles) that partial
aggregation merges map-side, so neither a busy station nor a busy day
concentrates work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrotally.operators.clean import riders_of, station_records
from metrotally.plans.records_sql import RIDERS_SQL, STATION_RECORDS_SQL
from metrotally.sources.tables import read_table
from metrotally.workspace import materialize

# Relative standard deviation of the distinct-count sketch (about 16k registers).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10000


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    return station_records(read_table(spark, source_dir, "ridership_rows"))


def approx_distinct_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of distinct stations reporting on each service date."""
    return _records(spark, source_dir).groupBy("service_date").agg(
        F.approx_count_distinct("station_no", rsd=DISTINCT_RSD).alias("stations")
    )


# Exact reference for testing the sketch's error bound.
EXACT_DISTINCT_STATIONS_SQL = f"""
SELECT service_date, count(DISTINCT station_no) AS stations
FROM ({STATION_RECORDS_SQL}) GROUP BY service_date
"""

# Exact daily riders per station, for testing the quantile ranks.
DAILY_RIDERS_SQL = f"""
SELECT station_no, service_date, CAST(sum({RIDERS_SQL}) AS BIGINT) AS riders
FROM ({STATION_RECORDS_SQL}) GROUP BY 1, 2
"""


def approx_band_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each station's daily riders."""
    daily = _records(spark, source_dir).groupBy("station_no", "service_date").agg(
        F.sum(riders_of()).alias("riders")
    )
    q = F.percentile_approx("riders", [0.5, 0.95], QUANTILE_ACCURACY)
    return daily.groupBy("station_no").agg(
        F.count(F.lit(1)).alias("days"), q.alias("_q")
    ).select(
        "station_no", "days",
        F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p95"),
    )


def heavy_hitter_stations(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Stations carrying at least ``share`` of all riders.

    Per-station sums are combined map-side in the one pass that reads the
    records and kept (their size is the number of stations, not of rows);
    the grand total is a single number taken from that small table.
    """
    per_station = materialize(
        _records(spark, source_dir).groupBy("station_no").agg(F.sum(riders_of()).alias("riders"))
    )
    total = per_station.agg(F.sum("riders")).first()[0] or 0
    return per_station.where(F.col("riders") >= F.lit(share) * F.lit(total)).select(
        "station_no", "riders"
    )


HEAVY_HITTER_STATIONS_SQL = f"""
SELECT station_no, riders FROM (
  SELECT station_no, riders, sum(riders) OVER () AS total
  FROM (SELECT station_no, CAST(sum({RIDERS_SQL}) AS BIGINT) AS riders
        FROM ({STATION_RECORDS_SQL}) GROUP BY 1)
) WHERE riders >= 0.01 * total
"""
