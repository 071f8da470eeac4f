"""Station register, map tiles, service gaps and peak load."""

import datetime as dt
import math

import pytest

from metrotally.plans import network
from tests.compare import assert_same_bag


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_gaps_and_load_match_sql(spark, request, which):
    source = request.getfixturevalue(which)
    assert_same_bag(network.station_service_gaps(spark, source), source, network.STATION_SERVICE_GAPS_SQL)
    assert_same_bag(network.station_transfer_load(spark, source), source, network.STATION_TRANSFER_LOAD_SQL)


def test_latest_full_point_counts(spark):
    early, late = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    rows = [
        (7, early, 1, "old", 1.0, 1.0), (3, late, 1, "b", 2.0, 5.0), (3, late, 1, None, 2.0, 5.0), (3, late, 1, "a", 3.0, 1.0),
        (7, early, 2, "kept", 1.0, 1.0), (3, late, 2, "no point", None, 1.0), (3, late, None, "no number", 1.0, 1.0)]
    frame = spark.createDataFrame(
        rows, "request_id long, requested_at timestamp, station_no long, station_name string, latitude double, longitude double")
    assert sorted(map(tuple, network.latest_points(frame).collect())) == [(1, None, 2.0, 5.0, 3), (2, "kept", 1.0, 1.0, 7)]


def test_tiles_hold_all_stations_at_every_zoom(spark, small_dir):
    points = network.coordinate_register(spark, small_dir).collect()
    found = network.map_tile_totals(spark, small_dir).collect()
    expected = {}
    for p in points:
        phi = math.radians(p.latitude)
        for z in range(8, 15):
            tile = (z, math.floor((p.longitude + 180) / 360 * 2**z),
                    math.floor((1 - math.log(math.tan(phi) + 1 / math.cos(phi)) / math.pi) / 2 * 2**z))
            expected[tile] = expected.get(tile, 0) + 1
    assert {(r.zoom, r.x, r.y): r.stations for r in found} == expected
    assert len({sum(r.riders for r in found if r.zoom == z) for z in range(8, 15)}) == 1
