"""Lines delivered again, late lines over several batches, and widely spread points.

All rows are made up for the tests.
"""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from metrotally.operators.clean import clean_records
from metrotally.operators.sequence import prior_max
from metrotally.sources.tables import TABLES
from metrotally.streaming import ridership as streaming


def lines(spark, *rows):
    """Raw lines from (file name, line, date, station, first band)."""
    frame = spark.createDataFrame(rows, "file_name string, line_no long, service_date string, station_no string, b05_06 string")
    names = [c.split()[0] for c in TABLES["ridership_rows"].split(", ")]
    return frame.select(*(F.col(c) if c in frame.columns else F.lit(None).cast("string").alias(c) for c in names))


def test_fullest_raw_copy_counts_even_without_a_date(spark):
    rows = lines(
        spark, ("ridership_2020.csv", 1, "2020-01-01", "5", None), ("ridership_2020.csv", 1, "total", "5", "NA"),
        ("ridership_2020.csv", 2, "2020-01-01", "5", "9"), ("ridership_2020.csv", 2, "2020-01-01", "5", "10"))
    assert [(r.line_no, r.b05_06) for r in clean_records(rows).collect()] == [(2, 9)]


def test_better_copies_replace_earlier_ones(spark, tmp_path):
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    deliveries = [
        [("ridership_2020.csv", 1, "2020-01-01", "5", "7"), ("ridership_2020.csv", 2, "2020-01-01", "5", None),
         ("ridership_2021.csv", 1, "2021-01-01", "5", None)],
        [("ridership_2020.csv", 1, "2020-01-01", "5", None), ("ridership_2020.csv", 2, "2020-01-01", "5", "3")],
        [("ridership_2021.csv", 1, "no date", "5", "1")],
    ]
    seen = []
    for k, rows in enumerate(deliveries):
        lines(spark, *rows).write.parquet(f"{inbox}/ridership_rows_{k}.parquet")
        found = streaming.ridership_stream_ingest(spark, inbox, out_dir=out)
        seen.append(sorted((r.file_year, r.line_no, r.b05_06) for r in found.collect()))
    assert seen == [[(2020, 1, 7), (2020, 2, None), (2021, 1, None)], [(2020, 1, 7), (2020, 2, 3), (2021, 1, None)], [(2020, 1, 7), (2020, 2, 3)]]


def test_late_lines_are_told_by_earlier_batches(spark, tmp_path):
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    for k, day in enumerate(["2020-03-20", "2020-03-12", "2020-03-13"]):
        lines(spark, ("ridership_2020.csv", k, day, "5", "1")).write.parquet(f"{inbox}/ridership_rows_{k}.parquet")
        found = streaming.stream_late_drop(spark, inbox, out_dir=out)
    assert sorted(str(r.service_date) for r in found.collect()) == ["2020-03-13", "2020-03-20"]


@pytest.mark.parametrize("block", [1, 3, 100])
def test_running_maximum_crosses_blocks(spark, block):
    draw = random.Random(1)
    values = [(g, n, draw.randrange(99)) for g in "ab" for n in range(20)]
    found = prior_max(spark.createDataFrame(values, "g string, n long, v int"), "g", "n", "v", "m", block_lines=block)
    assert {(r.g, r.n): r.m for r in found.collect()} == {
        (g, n): max((v for h, k, v in values if h == g and k < n), default=None) for g, n, _ in values}
