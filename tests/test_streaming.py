"""Streaming jobs give the batch results, through stops and restarts."""

import shutil
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from metrotally.plans import analytics, records
from metrotally.sources.tables import TABLES, read_table
from metrotally.streaming import ridership as S


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _split_input(spark, source_dir: str, folder: Path, parts: int) -> list[Path]:
    """Copy the raw rows into ``parts`` files, each a separate stream input file."""
    rows = read_table(spark, source_dir, "ridership_rows")
    staged = folder / "staged"
    rows.repartition(parts, "file_name").write.parquet(str(staged))
    files = sorted(staged.glob("part-*.parquet"))
    return files


def test_ingest_survives_restart(spark, small_dir, tmp_path):
    files = _split_input(spark, small_dir, tmp_path, 4)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    out = str(tmp_path / "out")
    for i, f in enumerate(files):
        # Each run is a restart from the saved progress with one more file.
        shutil.copy(f, inbox / f"ridership_rows_{i}.parquet")
        result = S.ridership_stream_ingest(spark, str(inbox), out_dir=out, files_per_batch=1)
    # Deliver a file a second time: its lines must not be written again.
    shutil.copy(files[0], inbox / f"ridership_rows_again_{uuid.uuid4().hex}.parquet")
    result = S.ridership_stream_ingest(spark, str(inbox), out_dir=out, files_per_batch=1)
    expected = records.ridership_clean(spark, small_dir)
    assert _bag(result) == _bag(expected)


def test_daily_totals_stream_matches_batch(spark, small_dir, tmp_path):
    files = _split_input(spark, small_dir, tmp_path, 3)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    out = str(tmp_path / "out")
    for i, f in enumerate(files):
        shutil.copy(f, inbox / f"ridership_rows_{i}.parquet")
        result = S.stream_daily_totals(spark, str(inbox), out_dir=out, files_per_batch=1)
    assert _bag(result) == _bag(analytics.station_daily_totals(spark, small_dir))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_late_drop_matches_batch_report(spark, request, tmp_path, which):
    # Stream lines in file and line order, several files per batch; the odd
    # tables repeat lines with differing copies.
    source = request.getfixturevalue(which)
    result = S.stream_late_drop(spark, source, out_dir=str(tmp_path / "out"))
    late = records.late_row_report(spark, source).where(F.col("lag_days") > 7)
    clean = records.ridership_clean(spark, source)
    kept = clean.join(late.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    kept = kept.where(F.col("station_no").isNotNull() & (F.col("station_no") != 0))
    from metrotally.operators.clean import riders_of

    expected = kept.groupBy("station_no", "service_date", "direction").agg(
        F.sum(riders_of()).alias("riders"), F.count(F.lit(1)).alias("records")
    )
    assert _bag(result) == _bag(expected)
    dropped = result.sparkSession.read.parquet(str(tmp_path / "out" / "dropped"))
    assert dropped.count() == late.count()


def _deliver(spark, inbox: Path, n: int, lines: list[tuple]) -> None:
    """Write made-up lines (file, line, date, station, riders) as one more input file."""
    blank = dict.fromkeys(spark.createDataFrame([], TABLES["ridership_rows"]).columns)
    rows = [blank | {"file_name": f, "line_no": i, "service_date": day, "station_no": no, "direction": "x", "b05_06": riders}
            for f, i, day, no, riders in lines]
    staged = inbox.parent / f"staged-{n}"
    spark.createDataFrame(rows, TABLES["ridership_rows"]).coalesce(1).write.parquet(str(staged))
    shutil.copy(next(staged.glob("part-*.parquet")), inbox / f"ridership_rows_{n}.parquet")


def test_better_late_copies_replace_and_remove_lines(spark, tmp_path):
    far = S.PART_LINES * 3
    batches = [
        [("ridership_2015_a", 2, "2015-01-01", "7", None), ("ridership_2015_a", far, "2015-01-02", "7", "5"), ("other", 2, "2015-01-01", "8", "1")],
        [("ridership_2015_a", 2, "2015-03-01", "7", "9"), ("ridership_2016_a", 2, "2016-01-01", "7", "4")],
        [("other", 2, "xx", "8", "1"), ("ridership_2015_a", far, "2015-01-02", None, "5")],
    ]
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for n, lines in enumerate(batches):
        _deliver(spark, inbox, n, lines)
        found = {job.__name__: _bag(job(spark, str(inbox), out_dir=str(tmp_path / job.__name__), files_per_batch=1))
                 for job in (S.ridership_stream_ingest, S.stream_daily_totals, S.stream_late_drop)}
        every = tmp_path / f"all-{n}"
        every.mkdir()
        spark.read.parquet(str(inbox)).write.parquet(str(every / "ridership_rows.parquet"))
        assert found["ridership_stream_ingest"] == _bag(records.ridership_clean(spark, str(every)))
        assert found["stream_daily_totals"] == _bag(analytics.station_daily_totals(spark, str(every)))
        late = spark.read.parquet(str(tmp_path / "stream_late_drop" / "dropped"))
        assert [r.line_no for r in late.collect()] == ([far] if n else [])
    first_part = [p for p in (tmp_path / "ridership_stream_ingest" / "lines" / "version=1").iterdir() if p.name.startswith("part=")]
    assert len(first_part) == 2  # the far part of the file was not touched


def test_streams_of_empty_tables_have_no_rows(spark, tmp_path):
    _deliver(spark, tmp_path, 0, [])
    for job in (S.ridership_stream_ingest, S.stream_daily_totals, S.stream_late_drop):
        assert job(spark, str(tmp_path), out_dir=str(tmp_path / job.__name__)).count() == 0
