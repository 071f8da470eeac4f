"""Appends that can be repeated, and statements with bound values, on made-up rows."""

from __future__ import annotations

import uuid

import pytest

from metrotally.plans import markers, records, uploads
from metrotally.plans.tables import VersionedTable, append_batches
from metrotally.sources.tables import TABLES


def rows_of(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_a_batch_sent_twice_stays_once(spark, scratch):
    path = f"{scratch}/table"
    frame = lambda rows: spark.createDataFrame(rows, "file_name string, n long")
    append_batches(frame([("2015=a.csv", 1), ("2015=a.csv", 1), ("b", 2), (None, 3)]), path, "file_name")
    append_batches(frame([("b", 2)]), path, "file_name")
    append_batches(frame([("b", 5), ("b", 6), ("c", 7)]), path, "file_name")
    table = spark.read.schema("file_name string, n long").parquet(path).select("file_name", "n")
    assert rows_of(table) == rows_of(frame([("2015=a.csv", 1), ("2015=a.csv", 1), ("b", 5), ("b", 6), ("c", 7), (None, 3)]))


def test_bulk_append_of_one_more_file_keeps_the_others(spark, scratch):
    columns = TABLES["ridership_rows"]
    blank = spark.createDataFrame([], columns)

    def deliver(folder, *files):
        lines = [dict.fromkeys(blank.columns) | {"file_name": f, "line_no": n, "service_date": "2015-01-01"} for f in files for n in (2, 3)]
        spark.createDataFrame(lines, columns).write.parquet(f"{scratch}/{folder}/ridership_rows.parquet")
        found = records.bulk_append(spark, f"{scratch}/{folder}", out_dir=f"{scratch}/table").collect()
        return sorted((r.batch_no, r.file_name, r.line_no) for r in found)

    assert deliver("one", "b.csv") == [(1, "b.csv", 2), (1, "b.csv", 3)]
    both = [(1, "a.csv", 2), (1, "a.csv", 3), (2, "b.csv", 2), (2, "b.csv", 3)]
    assert deliver("two", "a.csv") == both
    assert deliver("three", "a.csv", "b.csv") == both


def test_appended_requests_keep_earlier_rows(spark, small_dir, scratch):
    name = uploads.COORDINATE_TABLE
    VersionedTable(f"{scratch}/c", name).replace(spark, spark.createDataFrame(
        [(5, "made up", 1.0, 2.0)], "station_no long, station_name string, latitude double, longitude double"))
    appended = rows_of(uploads.coordinate_append(spark, small_dir))
    assert rows_of(uploads.coordinate_append(spark, small_dir)) == appended
    held = spark.table(name)
    assert held.count() == len(appended) + 1
    assert [r.station_name for r in held.where("request_id is null").collect()] == ["made up"]
    uploads.coordinate_upload(spark, small_dir)
    assert spark.table(name).columns == uploads.PREVIEW_ORDER


def test_tables_change_between_batches_and_versions(spark, scratch):
    table = VersionedTable(f"{scratch}/t", f"made_up_{uuid.uuid4().hex[:8]}")
    frame = lambda *rows: spark.createDataFrame(rows, "batch long, n long")
    table.append_batches(spark, frame((1, 1), (2, 2)), "batch")
    table.append_batches(spark, frame((2, 3), (None, 4)), "batch")
    assert rows_of(table.read(spark).select("batch", "n")) == rows_of(frame((1, 1), (2, 3), (None, 4)))
    table.replace(spark, frame((7, 7), (8, 8)))
    table.append_batches(spark, frame((8, 9)), "batch")
    assert rows_of(table.read(spark).select("batch", "n")) == rows_of(frame((7, 7), (8, 9)))


@pytest.mark.parametrize("name", ["한가람", "한가람　", " 한가람", "' or '1'='1", "\\' or name <> \":lowest\" -- ", "{t}", None])
def test_bound_values_pass_unchanged(spark, name):
    table = spark.createDataFrame([("한가람",), ("한가람　",), (" 한가람",), ("x",)], "name string")
    found = markers.run_select(spark, "select :name as name, count(*) as n from t where name = :name;", {"t": table}, {"name": name})
    assert [tuple(r) for r in found.collect()] == [(name, int(name is not None and "한가람" in name))]


def test_searches_match_the_summary(spark, small_dir):
    summary = markers.service_summary(spark, small_dir).collect()
    found = [tuple(r) for r in markers.bound_select(spark, small_dir).orderBy("search_no").collect()]
    expected = []
    for n, (name, lowest) in enumerate(markers.SEARCHES, 1):
        own = [r.riders for r in summary if name is not None and r["역명"] == name and r["역번호"] >= lowest]
        expected.append((n, name, len(own), sum(r or 0 for r in own) if any(r is not None for r in own) else None))
    assert found == expected and found[0][2] > 0
