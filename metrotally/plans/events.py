"""Events: unusual days of neighbouring stations that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrotally.functions.geo import EARTH_RADIUS_M, haversine_m
from metrotally.operators.components import connected_components
from metrotally.plans.analytics import ridership_anomalies
from metrotally.plans.network import coordinate_register
from metrotally.workspace import materialize


def stations_within(points: DataFrame, metres: float) -> DataFrame:
    """(station_no, neighbour_no) of different stations at most ``metres`` apart, both ways round.

    Space is cut into cells with edges of that length, so a station only
    meets those in its own and the adjacent cells.
    """
    phi, lam = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)}
    # A little more than the distance, for rounding.
    cells = {axis: F.floor((at + 1) * EARTH_RADIUS_M / (1.001 * metres)) for axis, at in axes.items()}
    placed = points.select("station_no", "latitude", "longitude", *(cell.alias(axis) for axis, cell in cells.items()))
    others = placed.withColumnsRenamed({"station_no": "neighbour_no", "latitude": "lat", "longitude": "lng"})
    for axis in axes:
        placed = placed.withColumn(axis, F.explode(F.array(F.col(axis) - 1, F.col(axis), F.col(axis) + 1)))
    near = haversine_m("latitude", "longitude", "lat", "lng") <= metres
    return placed.join(others, list(axes)).where((F.col("station_no") != F.col("neighbour_no")) & near).select(
        "station_no", "neighbour_no")


def stretches(days: DataFrame) -> DataFrame:
    """Join days of one station and kind that follow each other.

    ``node`` holds first date, station and kind.  In this order, the smallest
    node of an event names its first date and the smallest station on it.
    """
    own = Window.partitionBy("station_no", "kind").orderBy("service_date")
    # Dates that follow each other are all equally far ahead of their position.
    run = F.date_sub("service_date", F.row_number().over(own))
    return days.withColumn("run", run).groupBy("station_no", "kind", "run").agg(
        F.min("service_date").alias("first_date"), F.max("service_date").alias("last_date"),
        F.count("*").alias("station_days"), F.sum("excess").alias("excess"),
    ).select(F.struct("first_date", "station_no", "kind").alias("node"), "*").drop("run")


def join_events(anomalies: DataFrame, points: DataFrame, metres: float = 3_000.0) -> DataFrame:
    """Events from unusual station days (station_no, service_date, riders, mean) and one point per station.

    Days of the same kind (surge: more riders than usual, slump: fewer) are
    linked when they are at most one day apart and their stations are the same
    or at most ``metres`` apart.  An event is everything that links connect.
    """
    days = anomalies.select(
        "station_no", "service_date", F.when(F.col("riders") > F.col("mean"), "surge").otherwise("slump").alias("kind"),
        (F.col("riders") - F.col("mean")).alias("excess"))
    parts = materialize(stretches(days))
    # Stretches at most a day apart share a month once each is a day longer.
    after = F.date_add("last_date", 1)
    months = F.sequence(F.trunc("first_date", "month"), F.trunc(after, "month"), F.expr("interval 1 month"))
    monthly = parts.select("node", "station_no", "kind", "first_date", after.alias("after"), F.explode(months).alias("month"))
    others = monthly.select(
        F.col("node").alias("b"), F.col("station_no").alias("neighbour_no"), "kind", "month",
        F.col("first_date").alias("other_first"), F.col("after").alias("other_after"))
    met = monthly.join(stations_within(points, metres), "station_no").join(others, ["neighbour_no", "kind", "month"])
    links = met.where("first_date <= other_after AND other_first <= after").select(F.col("node").alias("a"), "b")
    whole = parts.join(connected_components(links), "node", "left").withColumn("event", F.coalesce("component", "node"))
    return whole.groupBy("event").agg(
        F.max("last_date").alias("last_date"), F.count_distinct("station_no").alias("stations"),
        F.sum("station_days").alias("station_days"), F.sum("excess").alias("excess"),
    ).select("event.first_date", "event.station_no", "last_date", "event.kind", "stations", "station_days", "excess")


def ridership_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Festivals, closures and the like: unusual days of neighbouring stations, joined into events."""
    return join_events(ridership_anomalies(spark, source_dir), coordinate_register(spark, source_dir))
