"""Ridership analyses over the clean records.

Every job cleans ``ridership_rows`` (``clean_records``) and aggregates.  A
job also accepts ``records``: the clean records already written by the
cleaning job, so that a set of analyses reads the cleaned, year-partitioned
table (pruned to the columns and years it needs) instead of cleaning the
raw lines again.  Aggregations use partial (map-side) aggregation, so a station
that carries a large share of all rows costs no more than its number of
distinct groups after the map side.  Windows only ever run over data that
is already aggregated to one row per station and day or coarser, and are
always partitioned by station, year or file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrotally.bands import ALIGHTING, BAND_COLUMNS, BAND_LABELS, BOARDING
from metrotally.operators.clean import clean_records, riders_of, station_records
from metrotally.operators.reshape import unpivot_bands
from metrotally.plans.records_sql import (
    BAND_STRUCTS_SQL,
    CLEAN_RECORDS_SQL,
    RIDERS_SQL,
    STATION_RECORDS_SQL,
)
from metrotally.sources.tables import read_table


def _records(spark: SparkSession, source_dir: str, records: DataFrame | None) -> DataFrame:
    """Clean records: the given ones (for example the table written by the
    cleaning job), else cleaned from the raw rows."""
    if records is not None:
        return records
    return clean_records(read_table(spark, source_dir, "ridership_rows"))


def _station_records(spark: SparkSession, source_dir: str, records: DataFrame | None) -> DataFrame:
    """Clean records that name a station (station number neither NULL nor 0)."""
    if records is None:
        return station_records(read_table(spark, source_dir, "ridership_rows"))
    return records.where(F.col("station_no").isNotNull() & (F.col("station_no") != 0))


def _station_daily(records: DataFrame) -> DataFrame:
    """Riders per station and service date over all directions."""
    return records.groupBy("station_no", "service_date").agg(
        F.sum(riders_of()).alias("riders")
    )


def _band_sums(records: DataFrame, keys: list[str]) -> DataFrame:
    """Per group, the sum of each band's non-NULL values (0 when there are none)."""
    return records.groupBy(*keys).agg(
        *[F.coalesce(F.sum(b), F.lit(0).cast("bigint")).alias(b) for b in BAND_COLUMNS]
    )


# ---------------------------------------------------------------------------
# Daily, monthly and yearly totals


def station_daily_totals(spark: SparkSession, source_dir: str, records: DataFrame | None = None) -> DataFrame:
    """Daily riders per station and direction, late corrections and gate groups included."""
    records = _station_records(spark, source_dir, records)
    return records.groupBy("station_no", "service_date", "direction").agg(
        F.sum(riders_of()).alias("riders"), F.count(F.lit(1)).alias("records")
    )


STATION_DAILY_TOTALS_SQL = f"""
SELECT station_no, service_date, direction,
       CAST(sum({RIDERS_SQL}) AS BIGINT) AS riders, count(*) AS records
FROM ({STATION_RECORDS_SQL})
GROUP BY station_no, service_date, direction
"""


def station_monthly_totals(spark: SparkSession, source_dir: str, records: DataFrame | None = None) -> DataFrame:
    """Monthly boardings, alightings and all riders per station."""
    records = _station_records(spark, source_dir, records)
    riders = riders_of()
    zero = F.lit(0).cast("bigint")
    return records.groupBy("station_no", F.trunc("service_date", "month").alias("month")).agg(
        F.sum(F.when(F.col("direction") == BOARDING, riders).otherwise(zero)).alias("boardings"),
        F.sum(F.when(F.col("direction") == ALIGHTING, riders).otherwise(zero)).alias("alightings"),
        F.sum(riders).alias("riders"),
    )


STATION_MONTHLY_TOTALS_SQL = f"""
SELECT station_no, CAST(date_trunc('month', service_date) AS DATE) AS month,
       CAST(sum(CASE WHEN direction = '{BOARDING}' THEN {RIDERS_SQL} ELSE 0 END) AS BIGINT) AS boardings,
       CAST(sum(CASE WHEN direction = '{ALIGHTING}' THEN {RIDERS_SQL} ELSE 0 END) AS BIGINT) AS alightings,
       CAST(sum({RIDERS_SQL}) AS BIGINT) AS riders
FROM ({STATION_RECORDS_SQL})
GROUP BY 1, 2
"""


def _station_yearly(records: DataFrame) -> DataFrame:
    return records.groupBy("station_no", F.year("service_date").alias("year")).agg(
        F.sum(riders_of()).alias("riders")
    )


def station_yearly_rank(spark: SparkSession, source_dir: str, top: int = 10,
                        records: DataFrame | None = None) -> DataFrame:
    """The ``top`` busiest stations of each calendar year by riders."""
    yearly = _station_yearly(_station_records(spark, source_dir, records))
    order = Window.partitionBy("year").orderBy(F.desc("riders"), F.asc("station_no"))
    return (
        yearly.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("year", "rank", "station_no", "riders")
    )


STATION_YEARLY_RANK_SQL = f"""
SELECT year, rank, station_no, riders FROM (
  SELECT year, station_no, riders,
         CAST(row_number() OVER (PARTITION BY year ORDER BY riders DESC, station_no ASC) AS INTEGER) AS rank
  FROM (SELECT CAST(year(service_date) AS INTEGER) AS year, station_no,
               CAST(sum({RIDERS_SQL}) AS BIGINT) AS riders
        FROM ({STATION_RECORDS_SQL}) GROUP BY 1, 2)
) WHERE rank <= 10
"""


def boarding_alighting_balance(spark: SparkSession, source_dir: str, records: DataFrame | None = None) -> DataFrame:
    """Per station and year, boardings against alightings."""
    records = _station_records(spark, source_dir, records)
    riders = riders_of()
    zero = F.lit(0).cast("bigint")
    out = records.groupBy("station_no", F.year("service_date").alias("year")).agg(
        F.sum(F.when(F.col("direction") == BOARDING, riders).otherwise(zero)).alias("boardings"),
        F.sum(F.when(F.col("direction") == ALIGHTING, riders).otherwise(zero)).alias("alightings"),
    )
    return out.withColumn(
        "ratio",
        F.when(F.col("alightings") != 0, F.col("boardings") / F.col("alightings")),
    )


BOARDING_ALIGHTING_BALANCE_SQL = f"""
SELECT station_no, year, boardings, alightings,
       CASE WHEN alightings <> 0 THEN boardings / alightings END AS ratio
FROM (
  SELECT station_no, CAST(year(service_date) AS INTEGER) AS year,
         CAST(sum(CASE WHEN direction = '{BOARDING}' THEN {RIDERS_SQL} ELSE 0 END) AS BIGINT) AS boardings,
         CAST(sum(CASE WHEN direction = '{ALIGHTING}' THEN {RIDERS_SQL} ELSE 0 END) AS BIGINT) AS alightings
  FROM ({STATION_RECORDS_SQL}) GROUP BY 1, 2)
"""


def year_over_year_change(spark: SparkSession, source_dir: str, records: DataFrame | None = None) -> DataFrame:
    """Per station, each year's riders against the previous calendar year."""
    yearly = _station_yearly(_station_records(spark, source_dir, records))
    w = Window.partitionBy("station_no").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev = F.when(prev_year == F.col("year") - 1, F.lag("riders").over(w))
    out = yearly.withColumn("prev_riders", prev)
    change = F.when(
        F.col("prev_riders").isNotNull() & (F.col("prev_riders") != 0),
        (F.col("riders") - F.col("prev_riders")) / F.col("prev_riders"),
    )
    return out.withColumn("change", change).select(
        "station_no", "year", "riders", "prev_riders", "change"
    )


YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH y AS (
  SELECT station_no, CAST(year(service_date) AS INTEGER) AS year,
         CAST(sum({RIDERS_SQL}) AS BIGINT) AS riders
  FROM ({STATION_RECORDS_SQL}) GROUP BY 1, 2)
SELECT a.station_no, a.year, a.riders, b.riders AS prev_riders,
       CASE WHEN b.riders IS NOT NULL AND b.riders <> 0
            THEN (a.riders - b.riders) / b.riders END AS change
FROM y a LEFT JOIN y b ON a.station_no = b.station_no AND b.year = a.year - 1
"""


def rolling_7day_riders(spark: SparkSession, source_dir: str, records: DataFrame | None = None) -> DataFrame:
    """Per station and day, the day's riders and the trailing seven-day total."""
    daily = _station_daily(_station_records(spark, source_dir, records))
    day_no = F.unix_date("service_date")
    w = Window.partitionBy("station_no").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "station_no", "service_date", "riders", F.sum("riders").over(w).alias("riders_7d")
    )


ROLLING_7DAY_RIDERS_SQL = f"""
WITH d AS (
  SELECT station_no, service_date, CAST(sum({RIDERS_SQL}) AS BIGINT) AS riders
  FROM ({STATION_RECORDS_SQL}) GROUP BY 1, 2)
SELECT station_no, service_date, riders,
       CAST(sum(riders) OVER (PARTITION BY station_no ORDER BY service_date
            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS riders_7d
FROM d
"""


def busiest_day_per_year(spark: SparkSession, source_dir: str, records: DataFrame | None = None) -> DataFrame:
    """The single busiest service date of the whole network in each year."""
    records = _records(spark, source_dir, records)
    daily = records.groupBy("service_date").agg(F.sum(riders_of()).alias("riders"))
    w = Window.partitionBy("year").orderBy(F.desc("riders"), F.asc("service_date"))
    return (
        daily.withColumn("year", F.year("service_date"))
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("year", "service_date", "riders")
    )


BUSIEST_DAY_PER_YEAR_SQL = f"""
SELECT year, service_date, riders FROM (
  SELECT CAST(year(service_date) AS INTEGER) AS year, service_date, riders,
         row_number() OVER (PARTITION BY year(service_date) ORDER BY riders DESC, service_date) AS rn
  FROM (SELECT service_date, CAST(sum({RIDERS_SQL}) AS BIGINT) AS riders
        FROM ({CLEAN_RECORDS_SQL}) GROUP BY 1)
) WHERE rn = 1
"""


# ---------------------------------------------------------------------------
# Hour-band profiles


def peak_band_per_station(spark: SparkSession, source_dir: str, records: DataFrame | None = None) -> DataFrame:
    """Each station's busiest hour band over the whole history."""
    sums = _band_sums(_station_records(spark, source_dir, records), ["station_no"])
    peak = F.greatest(*[F.col(b) for b in BAND_COLUMNS])
    # First band, in file order, whose total equals the peak.
    label = F.when(F.col(BAND_COLUMNS[0]) == F.col("peak_riders"), F.lit(BAND_LABELS[0]))
    for b, lbl in zip(BAND_COLUMNS[1:], BAND_LABELS[1:]):
        label = label.when(F.col(b) == F.col("peak_riders"), F.lit(lbl))
    total = sum(F.col(b) for b in BAND_COLUMNS)
    return (
        sums.withColumn("peak_riders", peak)
        .withColumn("_all", total)
        .select(
            "station_no",
            label.alias("peak_band"),
            "peak_riders",
            F.when(F.col("_all") != 0, F.col("peak_riders") / F.col("_all")).alias("share"),
        )
    )


PEAK_BAND_PER_STATION_SQL = f"""
WITH b AS (
  SELECT station_no, s.band AS band, coalesce(sum(s.riders), 0) AS riders,
         list_position({[lbl for lbl in BAND_LABELS]}, s.band) AS pos
  FROM (SELECT station_no, unnest({BAND_STRUCTS_SQL}) AS s FROM ({STATION_RECORDS_SQL}))
  GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY station_no ORDER BY riders DESC, pos) AS rn,
             sum(riders) OVER (PARTITION BY station_no) AS all_riders FROM b)
SELECT station_no, band AS peak_band, CAST(riders AS BIGINT) AS peak_riders,
       CASE WHEN all_riders <> 0 THEN riders / all_riders END AS share
FROM r WHERE rn = 1
"""


def band_share_by_station(spark: SparkSession, source_dir: str, records: DataFrame | None = None) -> DataFrame:
    """Each station's riders per hour band with the band's share of its total."""
    sums = _band_sums(_station_records(spark, source_dir, records), ["station_no"])
    total = sum(F.col(b) for b in BAND_COLUMNS)
    long = unpivot_bands(sums.withColumn("_all", total), ["station_no", "_all"])
    return long.select(
        "station_no", "band", "riders",
        F.when(F.col("_all") != 0, F.col("riders") / F.col("_all")).alias("share"),
    )


BAND_SHARE_BY_STATION_SQL = f"""
WITH b AS (
  SELECT station_no, s.band AS band, CAST(coalesce(sum(s.riders), 0) AS BIGINT) AS riders
  FROM (SELECT station_no, unnest({BAND_STRUCTS_SQL}) AS s FROM ({STATION_RECORDS_SQL}))
  GROUP BY 1, 2)
SELECT station_no, band, riders,
       CASE WHEN sum(riders) OVER (PARTITION BY station_no) <> 0
            THEN riders / sum(riders) OVER (PARTITION BY station_no) END AS share
FROM b
"""


def network_band_totals(spark: SparkSession, source_dir: str, records: DataFrame | None = None) -> DataFrame:
    """Riders of the whole network per year and hour band, with each band's share."""
    records = _records(spark, source_dir, records)
    sums = _band_sums(records.withColumn("year", F.year("service_date")), ["year"])
    total = sum(F.col(b) for b in BAND_COLUMNS)
    long = unpivot_bands(sums.withColumn("_all", total), ["year", "_all"])
    return long.select(
        "year", "band", "riders",
        F.when(F.col("_all") != 0, F.col("riders") / F.col("_all")).alias("share"),
    )


NETWORK_BAND_TOTALS_SQL = f"""
WITH b AS (
  SELECT year, s.band AS band, CAST(coalesce(sum(s.riders), 0) AS BIGINT) AS riders
  FROM (SELECT CAST(year(service_date) AS INTEGER) AS year, unnest({BAND_STRUCTS_SQL}) AS s
        FROM ({CLEAN_RECORDS_SQL}))
  GROUP BY 1, 2)
SELECT year, band, riders,
       CASE WHEN sum(riders) OVER (PARTITION BY year) <> 0
            THEN riders / sum(riders) OVER (PARTITION BY year) END AS share
FROM b
"""


def weekday_band_profile(spark: SparkSession, source_dir: str, records: DataFrame | None = None) -> DataFrame:
    """Average riders per station, weekday (1 = Monday) and hour band."""
    records = _station_records(spark, source_dir, records)
    # Day level first: one row per station and date, then per weekday.
    daily = _band_sums(records, ["station_no", "service_date"])
    per_weekday = daily.groupBy(
        "station_no", (F.weekday("service_date") + 1).alias("weekday")
    ).agg(
        F.count(F.lit(1)).alias("days"),
        *[F.sum(b).alias(b) for b in BAND_COLUMNS],
    )
    long = unpivot_bands(per_weekday, ["station_no", "weekday", "days"], "band_sum")
    return long.select(
        "station_no", F.col("weekday").cast("int").alias("weekday"), "band", "days",
        (F.col("band_sum") / F.col("days")).alias("avg_riders"),
    )


WEEKDAY_BAND_PROFILE_SQL = f"""
WITH r AS (SELECT * FROM ({STATION_RECORDS_SQL})),
d AS (SELECT station_no, CAST(isodow(service_date) AS INTEGER) AS weekday,
             count(DISTINCT service_date) AS days
      FROM r GROUP BY 1, 2),
b AS (SELECT station_no, weekday, s.band AS band, coalesce(sum(s.riders), 0) AS band_sum
      FROM (SELECT station_no, CAST(isodow(service_date) AS INTEGER) AS weekday,
                   unnest({BAND_STRUCTS_SQL}) AS s FROM r)
      GROUP BY 1, 2, 3)
SELECT b.station_no, b.weekday, b.band, d.days, b.band_sum / d.days AS avg_riders
FROM b JOIN d USING (station_no, weekday)
"""


# ---------------------------------------------------------------------------
# Outliers and reconciliation


def ridership_anomalies(spark: SparkSession, source_dir: str, threshold: float = 3.0,
                        min_days: int = 8, records: DataFrame | None = None) -> DataFrame:
    """Days on which a station's riders lie over ``threshold`` sample deviations
    from its mean for that weekday and year (groups of at least ``min_days`` days)."""
    daily = _station_daily(_station_records(spark, source_dir, records))
    group = Window.partitionBy(
        "station_no", F.year("service_date"), F.weekday("service_date")
    )
    scored = daily.select(
        "station_no", "service_date", "riders",
        F.avg("riders").over(group).alias("mean"),
        F.stddev_samp("riders").over(group).alias("sd"),
        F.count(F.lit(1)).over(group).alias("_days"),
    )
    return (
        scored.where(
            (F.col("_days") >= min_days) & (F.col("sd") > 0)
            & (F.abs(F.col("riders") - F.col("mean")) > F.lit(threshold) * F.col("sd"))
        )
        .select("station_no", "service_date", "riders", "mean", "sd",
                ((F.col("riders") - F.col("mean")) / F.col("sd")).alias("z"))
    )


RIDERSHIP_ANOMALIES_SQL = f"""
WITH d AS (
  SELECT station_no, service_date, CAST(sum({RIDERS_SQL}) AS BIGINT) AS riders
  FROM ({STATION_RECORDS_SQL}) GROUP BY 1, 2),
s AS (
  SELECT *, avg(riders) OVER g AS mean, stddev_samp(riders) OVER g AS sd, count(*) OVER g AS n
  FROM d WINDOW g AS (PARTITION BY station_no, year(service_date), isodow(service_date)))
SELECT station_no, service_date, riders, mean, sd, (riders - mean) / sd AS z
FROM s WHERE n >= 8 AND sd > 0 AND abs(riders - mean) > 3 * sd
"""


def total_reconciliation(spark: SparkSession, source_dir: str, records: DataFrame | None = None) -> DataFrame:
    """Published row totals of older files against the sum of their bands."""
    records = _records(spark, source_dir, records).where(F.col("total").isNotNull())
    riders = riders_of()
    return records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("total") == riders, True)).alias("matching"),
        F.sum(F.col("total") - riders).alias("excess"),
    )


TOTAL_RECONCILIATION_SQL = f"""
SELECT file_name, count(*) AS records,
       count(*) FILTER (WHERE total = {RIDERS_SQL}) AS matching,
       CAST(sum(total - ({RIDERS_SQL})) AS BIGINT) AS excess
FROM ({CLEAN_RECORDS_SQL}) WHERE total IS NOT NULL
GROUP BY file_name
"""


# ---------------------------------------------------------------------------
# Station reference data


def station_name_variants(spark: SparkSession, source_dir: str, records: DataFrame | None = None) -> DataFrame:
    """Differing name spellings of one station number with how often each occurs."""
    records = _station_records(spark, source_dir, records).where(F.col("station_name").isNotNull())
    names = records.groupBy("station_no", "station_name").agg(F.count(F.lit(1)).alias("records"))
    per_station = Window.partitionBy("station_no")
    return (
        names.withColumn("_names", F.count(F.lit(1)).over(per_station))
        .where(F.col("_names") >= 2)
        .select("station_no", "station_name", "records")
    )


STATION_NAME_VARIANTS_SQL = f"""
SELECT station_no, station_name, records FROM (
  SELECT station_no, station_name, count(*) AS records,
         count(*) OVER (PARTITION BY station_no) AS n
  FROM ({STATION_RECORDS_SQL}) WHERE station_name IS NOT NULL
  GROUP BY 1, 2
) WHERE n >= 2
"""


def station_catalog(spark: SparkSession, source_dir: str, records: DataFrame | None = None) -> DataFrame:
    """One row per station: usual name, first and last service date, record count."""
    records = _station_records(spark, source_dir, records)
    # One pass: per (station, name) first, then per station.
    per_name = records.groupBy("station_no", "station_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("service_date").alias("first_date"),
        F.max("service_date").alias("last_date"),
    )
    named = F.col("station_name").isNotNull()
    # Most frequent name; ties go to the smallest name.
    top = F.min(F.when(named, F.struct((-F.col("n")).alias("neg_n"), F.col("station_name"))))
    return per_name.groupBy("station_no").agg(
        top.alias("_top"),
        F.count(F.when(named, True)).alias("names"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("n").alias("records"),
    ).select(
        "station_no", F.col("_top.station_name").alias("name"), "names",
        "first_date", "last_date", "records",
    )


STATION_CATALOG_SQL = f"""
WITH r AS (SELECT * FROM ({STATION_RECORDS_SQL})),
n AS (SELECT station_no, station_name, count(*) AS c FROM r
      WHERE station_name IS NOT NULL GROUP BY 1, 2),
top AS (SELECT station_no, station_name AS name, count(*) OVER (PARTITION BY station_no) AS names,
               row_number() OVER (PARTITION BY station_no ORDER BY c DESC, station_name COLLATE "binary") AS rn
        FROM n)
SELECT b.station_no, top.name, coalesce(top.names, 0) AS names,
       b.first_date, b.last_date, b.records
FROM (SELECT station_no, min(service_date) AS first_date, max(service_date) AS last_date,
             count(*) AS records FROM r GROUP BY 1) b
LEFT JOIN top ON top.station_no = b.station_no AND top.rn = 1
"""


def weekend_weekday_ratio(spark: SparkSession, source_dir: str, records: DataFrame | None = None) -> DataFrame:
    """Per station and year, average daily riders on weekends against weekdays.

    Commuter stations fall well below 1, leisure and shopping stations rise
    above it.  Averages are over the days with records; ``ratio`` is NULL
    without weekday riders.
    """
    daily = _station_daily(_station_records(spark, source_dir, records))
    weekend = F.weekday("service_date") >= 5
    out = daily.groupBy("station_no", F.year("service_date").alias("year")).agg(
        F.avg(F.when(~weekend, F.col("riders"))).alias("weekday_avg"),
        F.avg(F.when(weekend, F.col("riders"))).alias("weekend_avg"),
        F.count(F.when(~weekend, True)).alias("weekdays"),
        F.count(F.when(weekend, True)).alias("weekend_days"),
    )
    return out.withColumn(
        "ratio",
        F.when(F.col("weekday_avg") > 0, F.col("weekend_avg") / F.col("weekday_avg")),
    )


WEEKEND_WEEKDAY_RATIO_SQL = f"""
WITH d AS (
  SELECT station_no, service_date, CAST(sum({RIDERS_SQL}) AS BIGINT) AS riders,
         isodow(service_date) >= 6 AS weekend
  FROM ({STATION_RECORDS_SQL}) GROUP BY 1, 2)
SELECT station_no, CAST(year(service_date) AS INTEGER) AS year,
       avg(riders) FILTER (WHERE NOT weekend) AS weekday_avg,
       avg(riders) FILTER (WHERE weekend) AS weekend_avg,
       count(*) FILTER (WHERE NOT weekend) AS weekdays,
       count(*) FILTER (WHERE weekend) AS weekend_days,
       CASE WHEN avg(riders) FILTER (WHERE NOT weekend) > 0
            THEN avg(riders) FILTER (WHERE weekend) / avg(riders) FILTER (WHERE NOT weekend) END AS ratio
FROM d GROUP BY 1, 2
"""
