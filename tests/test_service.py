"""Callers' statements, tables by name and mode, corrected years, files by path, neighbours and lines."""

import datetime as dt
import json
import math
import random
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from metrotally.plans import markers, network, uploads
from metrotally.sources.tables import read_table
from tests.compare import assert_same_bag


def test_select_runs_as_written_and_leaves_views(spark):
    mine = spark.createDataFrame([("mine",)], "a string")
    mine.createOrReplaceTempView("stations")
    tables = {"stations": spark.createDataFrame([(1, None), (1, None), (2, "x{1}")], "no int, name string")}
    statements = [
        "select * from stations where no = 1;",
        "with s as (select name from stations where name rlike '^x.1}$' or name = '{') select name as `n` from s -- end",
        "select count(*) as n from stations order by n",
    ]
    found = Counter((r.statement_no, r.record) for r in markers.select_records(spark, statements, tables).collect())
    assert found == {(1, '{"no":1,"name":null}'): 2, (2, '{"n":"x{1}"}'): 1, (3, '{"n":3}'): 1}
    assert spark.table("stations").collect() == mine.collect()
    with pytest.raises(AnalysisException):
        markers.select_records(spark, ["select missing from stations"], tables)


def test_service_statements(spark, small_dir):
    found = [(r.statement_no, json.loads(r.record)) for r in markers.caller_select(spark, small_dir).collect()]
    tables = markers.service_tables(spark, small_dir)
    stations = {r[0] for r in tables["station_timeband_summary"].select("`역번호`").distinct().collect()}
    placed = tables["coordinate"].collect()
    assert {r["역번호"] for n, r in found if n == 1} == stations
    assert sum(n == 2 for n, _ in found) == sum(r["위도"] is None or r["경도"] is None for r in placed)
    assert {r["n"] for n, r in found if n == 3} <= {len(stations - {r["역번호"] for r in placed})}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_corrected_year_matches_sql(spark, request, which):
    source = request.getfixturevalue(which)
    assert_same_bag(markers.year_correction_refresh(spark, source), source, markers.YEAR_CORRECTION_REFRESH_SQL)


def test_a_delivery_without_records_empties_its_part(spark, scratch):
    store = markers.SummaryStore(f"{scratch}/s", part="file_year")
    columns = ", ".join(f"{b} long" for b in markers.BAND_COLUMNS)
    rows = [(year, 1, "a", *[n] * 20) for year, n in ((2015, 1), (2016, 10))]
    records = spark.createDataFrame(rows, f"file_year int, station_no int, station_name string, {columns}")
    assert {r.riders for r in store.merge(spark, records).collect()} == {11}
    assert {r.riders for r in store.merge(spark, records).collect()} == {11}
    assert {r.riders for r in store.replace_part(spark, 2016, records.where("false")).collect()} == {1}
    without_year = spark.createDataFrame([(None, 1, "a", *[100] * 20)], records.schema)
    for _ in range(2):
        assert {r.riders for r in store.merge(spark, without_year).collect()} == {101}


def test_uploads_reach_the_chosen_tables(spark, scratch):
    rows = spark.createDataFrame([(n, n * 10) for n in (1, 2, 3, 4, 5)], "request_id long, station_no long")

    def load(run, *chosen):
        choices = spark.createDataFrame(
            [(n, dt.datetime(2020, 1, n), f"made_up_{name}", mode) for n, name, mode in chosen],
            "request_id long, requested_at timestamp, table_name string, mode string")
        uploads.write_uploads(spark, rows, choices, f"{scratch}/{run}")
        return [sorted(r.request_id for r in spark.table(f"made_up_{name}").collect()) for name in "ab"]

    first = [(1, "a", "append"), (2, "a", "overwrite"), (3, "a", "append"), (4, "b", "append")]
    assert load("one", *first) == [[2, 3], [4]]
    assert load("two", (5, "a", "append"), (1, "b", "overwrite")) == [[2, 3, 5], [1]]


def test_weekly_tables_and_appends_hold_every_successful_request(spark, small_dir):
    appended = Counter(map(tuple, uploads.coordinate_append(spark, small_dir).collect()))
    assert appended == Counter(map(tuple, uploads.coordinate_append(spark, small_dir).collect()))
    for _ in range(2):
        weekly = uploads.upload_to_table(spark, small_dir)
        assert Counter(tuple(r)[1:] for r in weekly.collect()) == appended
    assert uploads.preview(spark, small_dir).columns == uploads.PREVIEW_ORDER


def test_map_from_files(spark, small_dir, tmp_path):
    lines = {}
    for table, column in (("ridership_lines", "line"), ("upload_lines", "raw")):
        for r in read_table(spark, small_dir, table).orderBy("file_name", "line_no").collect():
            raw = r[column].encode() if column == "line" else bytes(r[column])
            lines.setdefault((table, r.file_name), {})[r.line_no] = raw
    for (table, name), numbered in lines.items():
        (tmp_path / table).mkdir(exist_ok=True)
        (tmp_path / table / name).write_bytes(b"".join(raw + b"\n" for raw in numbered.values()))
    found = markers.map_from_files(
        spark, f"{tmp_path}/ridership_lines", f"{tmp_path}/upload_lines", read_table(spark, small_dir, "upload_manifest"))
    records = markers.records_from_lines(read_table(spark, small_dir, "ridership_lines"))
    expected = markers.join_coordinates(markers.timeband_summary(records), uploads.coordinate_rows(spark, small_dir))
    rows = Counter(map(tuple, found.collect()))
    assert rows and rows == Counter(map(tuple, expected.select(*found.columns).collect()))


@pytest.mark.parametrize("n", [0, 1, 3, 150])
def test_nearest_stations_match_all_pairs(spark, n):
    rng = random.Random(n)
    near = [(36 + rng.random() / 50, 127 + rng.random() / 50) for _ in range(n // 2)]
    far = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(n - n // 2)]
    # Repeated points, both sides of the date line and a pole.
    points = dict(enumerate((near + far)[: n - 5] + [(0.0, 179.999), (0.0, -179.999), (90.0, 5.0), (36.0, 127.0), (36.0, 127.0)][:n]))

    def metres(a, b):
        (p, l), (q, m) = (tuple(map(math.radians, x)) for x in (a, b))
        h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
        return 2 * 6371008.8 * math.asin(min(1, math.sqrt(h)))

    expected = {}
    for a, at in points.items():
        ranked = sorted((round(metres(at, to), 3), b) for b, to in points.items() if a != b)[:3]
        expected |= {(a, i): distance for i, (distance, _) in enumerate(ranked, 1)}
    frame = spark.createDataFrame([(k, *p) for k, p in points.items()], "station_no long, latitude double, longitude double")
    found = network.nearest(frame).collect()
    assert {(r.station_no, r.position): pytest.approx(r.distance_m, abs=0.01) for r in found} == expected
    assert len({(r.station_no, r.neighbour_no) for r in found}) == len(found)


def test_lines_of_uploaded_files(spark):
    # Made-up files: padded headers, a repeated station, missing fields, undecodable bytes and a file without lines.
    files = {
        "a.csv": ["역명, 노선　,고유역번호", "x, 1호선 ,\"1,001\"", "y,1호선,1001", "z,2호선,1001", "w,,7", "v,NaN,8", "u,3호선"],
        "b.csv": ["station_id,name", "5,five"],
        "c.csv": ["line,station_id", "1호선,6"],
    }
    rows = [(name, i, line.encode("cp949")) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    rows.append(("a.csv", 9, b"\xff\xff," + "4호선,9".encode("cp949")))
    found = network.stations_of_lines(spark.createDataFrame(rows, "file_name string, line_no int, raw binary"))
    assert sorted(map(tuple, found.collect())) == [("1호선", 6), ("1호선", 1001), ("2호선", 1001)]


def test_summary_changes_equal_a_rebuild_and_touch_only_their_stations(spark, scratch):
    store = markers.SummaryStore(f"{scratch}/s", part="file_year")
    columns = ", ".join(f"{b} long" for b in markers.BAND_COLUMNS)
    schema = f"file_year int, station_no int, station_name string, {columns}"

    def frame(rows):
        return spark.createDataFrame([(y, no, name, *[n] * 20) for y, no, name, n in rows], schema)

    def rebuilt(rows):
        return Counter(map(tuple, markers.timeband_summary(frame(rows)).collect()))

    years = {2015: [(2015, no, f"s{no}", no) for no in range(40)] + [(2015, 7, None, 3)], 2016: [(2016, 1, "s1", None), (2016, 90, "new", None)]}
    for rows in years.values():
        store.merge(spark, frame(rows))
    assert Counter(map(tuple, store.read(spark).collect())) == rebuilt(sum(years.values(), []))
    before = store.buckets(spark)
    years[2016] = [(2016, 1, "s1", 5)]
    found = store.replace_part(spark, 2016, frame(years[2016]))
    assert Counter(map(tuple, found.collect())) == rebuilt(sum(years.values(), []))
    assert Counter(map(tuple, spark.table(markers.SUMMARY_TABLE).drop("bucket").collect())) == rebuilt(sum(years.values(), []))
    assert sum(before.get(b) != path for b, path in store.buckets(spark).items()) <= 2

    # A change that broke off before its log entry does not count.
    markers.SummaryStore.signed(markers.timeband_summary(frame([(2017, 1, "s1", 1)]), ["file_year"])).write.partitionBy(
        "file_year").parquet(f"{scratch}/s/ledger/change=broken")
    years[2017] = [(2017, 2, "s2", 4)]
    assert Counter(map(tuple, store.merge(spark, frame(years[2017])).collect())) == rebuilt(sum(years.values(), []))
    for year in years:
        left = store.replace_part(spark, year, frame([]))
    assert left.count() == spark.table(markers.SUMMARY_TABLE).count() == 0
