"""The network on the map and over time: station register, map tiles, service gaps, peak load.

Records aggregate to one row per station (and day) before anything is joined
or ordered, so a station with many records costs no more than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrotally.bands import BAND_COLUMNS
from metrotally.functions import grouped_to_bigint, null_if_token, strip_padding, trim_spaces
from metrotally.functions.geo import EARTH_RADIUS_M, haversine_m
from metrotally.operators.clean import riders_of, station_records
from metrotally.operators.reshape import unpivot_bands
from metrotally.plans.records_sql import BAND_STRUCTS_SQL, STATION_RECORDS_SQL
from metrotally.plans.uploads import ingest_requests, typed_coordinates
from metrotally.sources.tables import read_table
from metrotally.sources.uploads import upload_fields
from metrotally.workspace import job_folder, materialize

# Web map tiles end short of the poles.
MOST_LATITUDE = 85.05


def _station_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return station_records(read_table(spark, source_dir, "ridership_rows"))


def latest_points(rows: DataFrame) -> DataFrame:
    """One point per station from coordinate rows with request_id and requested_at.

    The last request that lists a station with a full position counts; of its
    rows for the station, the smallest by latitude, longitude and name (NULL first).
    """
    best = F.min(F.struct(
        (-F.unix_micros("requested_at")).alias("age"), (-F.col("request_id")).alias("id"),
        "latitude", "longitude", "station_name"))
    usable = rows.dropna(subset=["station_no", "latitude", "longitude"])
    return usable.groupBy("station_no").agg(best.alias("b")).select(
        "station_no", "b.station_name", "b.latitude", "b.longitude", (-F.col("b.id")).alias("request_id"))


def coordinate_register(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The latest known point of every station over all successful uploads, as a stored table."""
    manifest = read_table(spark, source_dir, "upload_manifest")
    times = manifest.groupBy("request_id").agg(F.max("requested_at").alias("requested_at"))
    rows = typed_coordinates(ingest_requests(manifest, read_table(spark, source_dir, "upload_lines")))
    out = out_dir or job_folder(spark, "coordinate_register")
    latest_points(rows.join(times, "request_id")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# Edges of the cells searched one after the other, in metres; the last cell holds the whole globe.
CELL_EDGES = [2_000.0, 16_000.0, 128_000.0, 1_024_000.0, 4 * EARTH_RADIUS_M]


def nearest(points: DataFrame, count: int = 3) -> DataFrame:
    """The ``count`` nearest other stations of each station, from one row per station.

    Space is cut into cells, and a station meets only those in its own and the
    adjacent cells.  Whatever lies within a cell's edge is among them, so a
    station is done once its last neighbour is that near.  The few remote ones
    search again with larger cells.
    """
    phi, lam = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)}
    placed = materialize(points.select(
        "station_no", "latitude", "longitude", *(((at + 1) * EARTH_RADIUS_M).alias(axis) for axis, at in axes.items())))
    waiting, found = placed, []
    order = Window.partitionBy("station_no").orderBy("distance_m", "neighbour_no")
    for edge in CELL_EDGES:
        cells = {axis: F.floor(F.col(axis) / edge) for axis in axes}
        others = placed.select(
            F.col("station_no").alias("neighbour_no"), F.col("latitude").alias("lat"), F.col("longitude").alias("lng"),
            *(cell.alias(f"cell_{axis}") for axis, cell in cells.items()))
        asked = waiting
        for axis, cell in cells.items():
            asked = asked.withColumn(f"cell_{axis}", F.explode(F.array(cell - 1, cell, cell + 1)))
        met = asked.join(others, [f"cell_{axis}" for axis in axes]).where("station_no != neighbour_no")
        ranked = met.select("station_no", "neighbour_no", haversine_m("latitude", "longitude", "lat", "lng").alias("distance_m")) \
            .withColumn("position", F.row_number().over(order)).where(F.col("position") <= count)
        near = materialize(ranked.select("station_no", "position", "neighbour_no", "distance_m"))
        if edge == CELL_EDGES[-1]:
            found.append(near)
            break
        # A little less than the edge, for rounding.
        done = near.where((F.col("position") == count) & (F.col("distance_m") < 0.999 * edge)).select("station_no")
        found.append(near.join(done, "station_no", "left_semi"))
        waiting = materialize(waiting.join(done, "station_no", "left_anti"))
        if waiting.isEmpty():
            break
    return reduce(DataFrame.unionAll, found)


def nearest_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three nearest other stations of each station, to direct riders elsewhere when it closes."""
    return nearest(coordinate_register(spark, source_dir))


# Header names of the columns that hold a station's line and its number.
LINE_HEADERS = ["노선", "line"]
NUMBER_HEADERS = ["고유역번호", "역번호", "station_id"]


def stations_of_lines(upload_lines: DataFrame) -> DataFrame:
    """(line, station_no), each once, from the uploaded files that have both columns."""
    header = strip_padding("header")

    def field(names: list[str]) -> Column:
        return null_if_token(trim_spaces(F.min(F.when(header.isin(names), F.struct("field_no", "value")))["value"]))

    listed = upload_fields(upload_lines).where(~F.col("bad_bytes")).groupBy("file_name", "line_no").agg(
        field(LINE_HEADERS).alias("line"), grouped_to_bigint(field(NUMBER_HEADERS)).alias("station_no"))
    return listed.select("line", "station_no").dropna().distinct()


def line_ridership(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly stations and riders of each subway line; stations on no line count under NULL."""
    yearly = _station_records(spark, source_dir).groupBy(
        F.col("station_no").cast("bigint").alias("station_no"), F.year("service_date").alias("year")).agg(
        F.sum(riders_of()).alias("riders"))
    lines = stations_of_lines(read_table(spark, source_dir, "upload_lines"))
    return yearly.join(lines, "station_no", "left").groupBy("line", "year").agg(
        F.count("*").alias("stations"), F.sum("riders").alias("riders"))


def tiles(points: DataFrame, zooms: range) -> DataFrame:
    """Stations, riders and mean position per map tile, from one row per station."""
    phi = F.radians("latitude")
    across = (F.col("longitude") + 180) / 360
    down = (1 - F.log(F.tan(phi) + 1 / F.cos(phi)) / F.pi()) / 2
    count = F.pow(F.lit(2), "zoom")
    shown = points.where(F.col("latitude").between(-MOST_LATITUDE, MOST_LATITUDE) & (F.col("longitude") >= -180) & (F.col("longitude") < 180))
    return shown.withColumn("zoom", F.explode(F.array(*map(F.lit, zooms)))).groupBy(
        "zoom", F.floor(across * count).cast("int").alias("x"), F.floor(down * count).cast("int").alias("y")
    ).agg(F.count("*").alias("stations"), F.sum("riders").alias("riders"), F.avg("latitude").alias("lat"), F.avg("longitude").alias("lng"))


def map_tile_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations and riders per web map tile at zoom levels 8 to 14, for one marker per area."""
    riders = _station_records(spark, source_dir).groupBy(F.col("station_no").cast("bigint").alias("station_no")).agg(
        F.sum(riders_of()).alias("riders"))
    points = coordinate_register(spark, source_dir).join(riders, "station_no", "left").fillna(0, ["riders"])
    return tiles(points, range(8, 15))


def station_service_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stretches of days without a record of a station, between its first and last date.

    ``network_days`` counts the days of a gap on which other stations have
    records: 0 means that nothing was delivered at all.
    """
    days = materialize(_station_records(spark, source_dir).select("station_no", "service_date").distinct())
    # One row per calendar day of the whole history.
    calendar = days.select("service_date").distinct().withColumn("nth", F.row_number().over(Window.orderBy("service_date")))
    following = F.lead(F.struct("service_date", "nth")).over(Window.partitionBy("station_no").orderBy("service_date"))
    length = F.datediff("next.service_date", "service_date") - 1
    return days.join(calendar, "service_date").withColumn("next", following).where(length > 0).select(
        "station_no", F.date_add("service_date", 1).alias("gap_start"), F.date_sub("next.service_date", 1).alias("gap_end"),
        length.cast("bigint").alias("days"), (F.col("next.nth") - F.col("nth") - 1).cast("bigint").alias("network_days"))


STATION_SERVICE_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT station_no, service_date FROM ({STATION_RECORDS_SQL})),
n AS (SELECT *, lead(service_date) OVER (PARTITION BY station_no ORDER BY service_date) AS following FROM d),
c AS (SELECT DISTINCT service_date AS day FROM d)
SELECT station_no, service_date + 1 AS gap_start, following - 1 AS gap_end,
       CAST(following - service_date - 1 AS BIGINT) AS days, count(day) AS network_days
FROM n LEFT JOIN c ON day > service_date AND day < following
WHERE following - service_date > 1
GROUP BY station_no, service_date, following
"""


def station_transfer_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each station's share of the network's riders per hour band, and how that compares with its size.

    ``lean`` is above 1 where the station is busier in the band than its
    share of all riders suggests.
    """
    sums = _station_records(spark, source_dir).groupBy("station_no").agg(
        *(F.coalesce(F.sum(b), F.lit(0).cast("bigint")).alias(b) for b in BAND_COLUMNS))
    bands = materialize(unpivot_bands(sums.withColumn("own", riders_of()), ["station_no", "own"]))
    # Every band lists all stations, so their own totals add up to the network's.  One row a band.
    network = bands.groupBy("band").agg(F.sum("riders").alias("network_riders"), F.sum("own").alias("everything"))
    share = F.try_divide("riders", "network_riders")
    return bands.join(F.broadcast(network), "band").select(
        "station_no", "band", "riders", "network_riders", share.alias("share"),
        F.try_divide(share, F.try_divide("own", "everything")).alias("lean"))


STATION_TRANSFER_LOAD_SQL = f"""
WITH b AS (SELECT station_no, s.band AS band, CAST(coalesce(sum(s.riders), 0) AS BIGINT) AS riders
           FROM (SELECT station_no, unnest({BAND_STRUCTS_SQL}) AS s FROM ({STATION_RECORDS_SQL})) GROUP BY 1, 2),
n AS (SELECT *, CAST(sum(riders) OVER (PARTITION BY band) AS BIGINT) AS network_riders,
             sum(riders) OVER (PARTITION BY station_no) / nullif(sum(riders) OVER (), 0) AS size FROM b)
SELECT station_no, band, riders, network_riders, riders / nullif(network_riders, 0) AS share,
       riders / nullif(network_riders, 0) / nullif(size, 0) AS lean
FROM n
"""
