"""Station numbers recovered by name."""

import unicodedata

import pytest

from metrotally.plans import markers, recovery
from tests.compare import assert_same_bag


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_recovered_numbers_match_sql_and_reach_the_summary(spark, request, which):
    source = request.getfixturevalue(which)
    found = recovery.station_number_recovery(spark, source)
    assert_same_bag(found, source, recovery.STATION_NUMBER_RECOVERY_SQL)
    moved = sum(r.riders for r in found.where("station_no is not null").collect())
    unnumbered = recovery.UNNUMBERED

    def numbered_riders(table):
        return table.where(f"not ({unnumbered})").agg({"riders": "sum"}).first()[0]

    rebuilt = spark.table(markers.SUMMARY_TABLE)
    before = numbered_riders(markers._summary(spark, source))
    assert numbered_riders(rebuilt) == before + moved


def test_only_names_of_one_station_are_used(spark):
    rows = [
        (1, "가람역"), (2, "나루"), (3, "나루역"), (4, "역"), (5, "다리역역"), (None, unicodedata.normalize("NFD", "\t가람　")), (0, "가람"),
        (None, "나루"), (0, "나루"), (None, "역"), (None, None), (0, " "), (None, "다리역"), (None, "다리역역"), (6, "가람 역")]
    found = recovery.recover_numbers(spark.createDataFrame(rows, "station_no int, station_name string"))
    kept = {(r.station_no, r.station_name): (r.recovered_no, r.candidates) for r in found.collect()}
    assert len(kept) == len(rows) and all(kept[row][0] == row[0] for row in rows if row[0])
    assert [kept[row] for row in rows if not row[0]] == [
        (1, 1), (1, 1), (None, 2), (0, 2), (None, 0), (None, 0), (0, 0), (None, 0), (5, 1)]
