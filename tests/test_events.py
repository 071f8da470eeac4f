"""Events join the same unusual days as a search over all pairs."""

import datetime as dt
import math
import random
from metrotally.plans import events
from metrotally.plans.analytics import ridership_anomalies
from metrotally.plans.network import coordinate_register


def rows_of(frame):
    rows = [(*row[:-1], round(row.excess, 3)) for row in frame.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_no_unusual_days(spark):
    none = spark.createDataFrame([], "station_no int, service_date date, riders long, mean double")
    points = spark.createDataFrame([], "station_no long, latitude double, longitude double")
    assert events.join_events(none, points).count() == 0
