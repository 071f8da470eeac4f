"""Table maintenance: year partitions, versioned replacement, appends and keys."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from metrotally.operators.indexing import dense_index
from metrotally.plans import tables as T
from metrotally.plans import yearly as Y
from metrotally.sources.tables import read_table


def _counts(df):
    return {r.year: r.row_count for r in df.collect()}


def test_truncate_keeps_schema_and_accepts_reload(spark, small_dir, tmp_path):
    table = Y.build_year_table(spark, small_dir, folder=str(tmp_path / "years"))
    before = _counts(table.row_counts(spark))
    schema = table.read(spark).schema
    table.truncate_year(spark, 2015)
    after = _counts(table.row_counts(spark))
    assert 2015 not in after
    assert after == {y: n for y, n in before.items() if y != 2015}
    assert table.read(spark).schema == schema
    Y.load_into(spark, table, read_table(spark, small_dir, "ridership_lines"), [2015])
    assert _counts(table.row_counts(spark)) == before


def test_drop_removes_partition(spark, small_dir, tmp_path):
    table = Y.build_year_table(spark, small_dir, folder=str(tmp_path / "years"))
    table.drop_year(spark, 2015)
    parts = {r.partition for r in table.partitions(spark).collect()}
    assert "year=2015" not in parts and parts
    table.drop_year(spark, 1999)


def test_reload_replaces_only_its_year(spark, small_dir, tmp_path):
    table = Y.build_year_table(spark, small_dir, folder=str(tmp_path / "years"))
    before = _counts(table.row_counts(spark))
    lines = read_table(spark, small_dir, "ridership_lines")
    # Load 2016 from a changed copy: only 2016 may change.
    changed = lines.where(~((F.col("file_name").contains("2016")) & (F.col("line_no") % 2 == 0)))
    written = {r.year: r.rows_written for r in Y.load_into(spark, table, changed, [2016]).collect()}
    after = _counts(table.row_counts(spark))
    assert after[2016] == written[2016] < before[2016]
    assert {y: n for y, n in after.items() if y != 2016} == {y: n for y, n in before.items() if y != 2016}


def test_versioned_table_survives_failed_replace(spark, tmp_path):
    table = T.VersionedTable(str(tmp_path / "t"))
    table.replace(spark, spark.range(5))
    bad = spark.range(3).select((F.col("id") / F.lit(0)).cast("int").alias("id")) \
        .select(F.assert_true(F.col("id").isNull() & F.lit(False)).alias("id"))
    with pytest.raises(Exception):
        table.replace(spark, bad)
    assert table.read(spark).count() == 5


def test_append_with_keys_continues_across_batches(spark, tmp_path):
    path = str(tmp_path / "keyed")
    first = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "file_name string, line_no bigint")
    second = spark.createDataFrame([("c", 5), ("c", 1)], "file_name string, line_no bigint")
    order = [F.col("file_name"), F.col("line_no")]
    T.append_keyed(spark, first, path, order, "record_id")
    T.append_keyed(spark, second, path, order, "record_id")
    rows = sorted((r.record_id, r.file_name, r.line_no) for r in spark.read.parquet(path).collect())
    assert rows == [(1, "a", 1), (2, "a", 2), (3, "b", 1), (4, "c", 1), (5, "c", 5)]


def test_append_keeps_earlier_batches(spark, tmp_path):
    path = str(tmp_path / "appended")
    T.append_rows(spark.range(3), path)
    T.append_rows(spark.range(2), path)
    assert spark.read.parquet(path).count() == 5


def test_dense_index_same_at_any_partitioning(spark, small_dir):
    rows = read_table(spark, small_dir, "ridership_rows").select("file_name", "line_no", "station_no")
    order = [F.col("station_no").asc_nulls_first(), F.col("file_name"), F.col("line_no"),
             F.col("station_no")]
    distinct = rows.dropDuplicates(["file_name", "line_no"])
    a = {(r.file_name, r.line_no): r.idx for r in dense_index(distinct, order, partitions=3).collect()}
    b = {(r.file_name, r.line_no): r.idx for r in dense_index(distinct, order, partitions=17).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(len(a)))


def test_read_if_exists(spark, tmp_path):
    assert T.read_if_exists(spark, str(tmp_path / "nothing")) is None
    with pytest.raises(AnalysisException):
        spark.read.parquet(str(tmp_path / "nothing"))


def test_update_writes_only_partitions_with_changes(spark, tmp_path):
    table = T.VersionedTable(str(tmp_path / "t"))
    rows = [(1, 2015, '4"'), (2, 2015, None), (3, 2016, "5"), (4, 2017, '"')]
    table.replace(spark, spark.createDataFrame(rows, "id int, year int, riders string"), ["year"])
    before = {r.id: r.file for r in table.read(spark).select("id", F.col("_metadata.file_path").alias("file")).collect()}
    unquoted = {"riders": F.replace("riders", F.lit('"'), F.lit(""))}
    assert table.update(spark, unquoted) == [2015, 2017]
    after = {r.id: r for r in table.read(spark).select("*", F.col("_metadata.file_path").alias("file")).collect()}
    assert {i: (r.year, r.riders) for i, r in after.items()} == {
        1: (2015, "4"), 2: (2015, None), 3: (2016, "5"), 4: (2017, "")}
    assert after[3].file == before[3] and after[1].file != before[1]
    assert table.update(spark, unquoted) == []
    assert table.remove_replaced(spark, after_seconds=3600) == 0
    assert table.remove_replaced(spark, after_seconds=0) == 2
    assert table.read(spark).count() == 4
    assert not (tmp_path / "t" / before[1].split("/")[-3] / "year=2015").exists()


def test_update_keeps_rows_in_the_files_they_lie_in(spark, tmp_path):
    table = T.VersionedTable(str(tmp_path / "t"))
    rows = spark.range(12, numPartitions=3).select("id", (F.col("id") % 2).cast("int").alias("half"))
    table.replace(spark, rows, ["half"])

    def files():
        held = table.read(spark).groupBy(F.col("_metadata.file_path")).agg(F.sort_array(F.collect_list(F.col("id") % 100)))
        return sorted(r[1] for r in held.collect())

    before = files()
    assert len(before) == 6
    assert table.update(spark, {"id": F.col("id") + 100}) == [0, 1]
    assert files() == before


def test_failed_update_leaves_every_row(spark, tmp_path):
    table = T.VersionedTable(str(tmp_path / "t"))
    table.replace(spark, spark.range(6).select("id", (F.col("id") % 2).cast("int").alias("half")), ["half"])
    with pytest.raises(Exception, match="made to fail"):
        table.update(spark, {"id": F.when(F.col("id") < 5, F.col("id") + 1).otherwise(F.raise_error(F.lit("made to fail")))})
    assert sorted(r.id for r in table.read(spark).collect()) == list(range(6))


def test_replacing_a_partitioned_table_replaces_its_partitions(spark, tmp_path):
    table = T.VersionedTable(str(tmp_path / "t"))
    for size in (6, 4):
        table.replace(spark, spark.range(size).withColumn("part", F.lit(1)), ["part"])
    assert table.read(spark).count() == 4
    table.update(spark, {"id": F.col("id") + 10})
    table.replace(spark, spark.range(3).withColumn("part", F.lit(1)), ["part"])
    table.remove_replaced(spark, after_seconds=0)
    assert sorted(r.id for r in table.read(spark).collect()) == [0, 1, 2]


def test_year_load_gathers_a_year_and_counts_while_writing(spark, small_dir, tmp_path):
    table = Y.build_year_table(spark, small_dir, folder=str(tmp_path / "years"))
    files = {r.year: r.n for r in table.read(spark).groupBy("year").agg(
        F.count_distinct("_metadata.file_path").alias("n")).collect()}
    assert files and set(files.values()) == {1}
    report = spark.read.parquet(str(tmp_path / "years" / "reports" / "load-1"))
    assert {r.year: r.rows_written for r in report.collect()} == _counts(table.row_counts(spark))


def test_year_load_of_header_lines_alone(spark, tmp_path):
    lines = spark.createDataFrame([("subway_2015.csv", 1, "a,b")], "file_name string, line_no bigint, line string")
    table = T.YearTable(str(tmp_path / "years" / "table"))
    table.create_if_missing(spark, Y.YEAR_TABLE_DDL)
    assert Y.load_into(spark, table, lines).count() == 0
    assert Y.load_into(spark, table, lines.limit(0)).count() == 0
