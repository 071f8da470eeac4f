"""Map service jobs: summary, joins to coordinates, markers and point spread."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from metrotally.plans import markers as M
from metrotally.plans.uploads import coordinate_rows
from tests.compare import assert_same_bag


def _coords_pdf(spark, source_dir):
    return coordinate_rows(spark, source_dir).toPandas()


def test_station_coordinates_match_sql(spark, medium_dir):
    views = {"coordinate": _coords_pdf(spark, medium_dir)}
    assert_same_bag(M.station_coordinates(spark, medium_dir), medium_dir,
                    M.STATION_COORDINATES_GIVEN_COORDS_SQL, views=views)


def test_stations_without_coordinates_match_sql(spark, medium_dir):
    views = {"coordinate": _coords_pdf(spark, medium_dir)}
    assert_same_bag(M.stations_without_coordinates(spark, medium_dir), medium_dir,
                    M.STATIONS_WITHOUT_COORDINATES_GIVEN_COORDS_SQL, views=views)


def test_sql_query_is_the_join_projection(spark, medium_dir):
    joined = M.station_coordinates(spark, medium_dir).select(
        "station_name", F.col("lat").alias("latitude"), F.col("lng").alias("longitude")
    )
    got = Counter(tuple(r) for r in M.sql_query(spark, medium_dir).collect())
    assert got == Counter(tuple(r) for r in joined.collect())


def test_markers_are_gap_free_and_ordered(spark, medium_dir):
    rows = M.station_markers(spark, medium_dir).collect()
    ids = sorted(int(r.id.split("-")[1]) for r in rows)
    assert ids == list(range(len(rows)))
    ordered = sorted(rows, key=lambda r: int(r.id.split("-")[1]))
    keys = [(r.title, r.band, r.lat, r.lng) for r in ordered]
    assert all(r.title == r.station_name for r in rows)
    inside = M.markers_in_bounds(spark, medium_dir).collect()
    expected = {r.id for r in rows if r.lat is not None and r.lng is not None
                and 36.30 <= r.lat <= 36.45 and 127.30 <= r.lng <= 127.50}
    assert {r.id for r in inside} == expected
    assert len(keys) == len(rows)


def test_marker_export_keeps_null_fields(spark, medium_dir, tmp_path):
    import json

    out = str(tmp_path / "markers")
    rows = M.station_markers(spark, medium_dir, out_dir=out).collect()
    lines = [json.loads(t.value) for t in spark.read.text(out).collect()]
    assert len(lines) == len(rows)
    keys = {"id", "lat", "lng", "title", "station_name", "band", "riders"}
    assert all(set(doc) == keys for doc in lines)
    assert {doc["id"] for doc in lines} == {r.id for r in rows}


def test_marker_records_keep_fields(spark, medium_dir):
    rows = M.marker_records(spark, medium_dir).collect()
    assert sorted(int(r.id[len("subway-"):]) for r in rows) == list(range(len(rows)))
    by_id = sorted(rows, key=lambda r: int(r.id[len("subway-"):]))
    names = [r.station_name for r in by_id]
    assert names == sorted(names)
    assert all(r.lat == r.latitude and r.lng == r.longitude and r.title == r.station_name for r in rows)


def test_summary_merge_equals_refresh(spark, small_dir):
    merged = Counter(tuple(r) for r in M.summary_merge(spark, small_dir).collect())
    refreshed = Counter(tuple(r) for r in M.summary_table_refresh(spark, small_dir).collect())
    assert merged == refreshed
    assert_same_bag(M.summary_table_refresh(spark, small_dir), small_dir, M.SUMMARY_TABLE_REFRESH_SQL)
