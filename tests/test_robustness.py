"""Folders of part files, long fields, odd numbers and repeated runs; all values are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from metrotally.functions.csvfields import split_csv_fields, unquote_field
from metrotally.functions.numbers import digits_to_bigint, lenient_int
from metrotally.plans import markers
from metrotally.plans.tables import VersionedTable
from metrotally.streaming.ridership import ridership_stream_ingest


def test_streams_read_a_table_of_part_files(spark, small_dir, scratch):
    rows = spark.read.parquet(f"{small_dir}/ridership_rows.parquet")
    rows.repartition(3).write.parquet(f"{scratch}/ridership_rows.parquet")
    assert ridership_stream_ingest(spark, scratch).count() == ridership_stream_ingest(spark, small_dir).count() > 0


def test_long_quoted_fields_are_split(spark):
    long = "a,b" * 70_000
    line = spark.createDataFrame([(f'1,"{long}",2',)], "line string")
    fields = line.select(split_csv_fields("line").alias("f")).select(F.size("f"), unquote_field(F.col("f")[1])).first()
    assert tuple(fields) == (3, long)


def test_numbers_at_their_limits(spark):
    texts = spark.createDataFrame([("1e3",), ("12\n",), ("\t7",), ("  7x",)], "t string")
    found = texts.select(lenient_int("t"), lenient_int("t", exponent=False), digits_to_bigint(F.col("t"))).collect()
    assert [tuple(r) for r in found] == [(1000, 1, None), (12, 12, None), (0, 0, None), (7, 7, None)]


def test_map_query_keeps_the_callers_views(spark, small_dir):
    spark.range(3).createOrReplaceTempView("coordinate")
    assert markers.sql_query(spark, small_dir).count() > 0
    assert spark.table("coordinate").count() == 3
    spark.catalog.dropTempView("coordinate")


def test_tables_are_replaced_by_later_processes(spark, scratch):
    for n in (1, 2):
        table = VersionedTable(f"{scratch}/table", "replaced_twice")
        table.replace(spark, spark.range(n))
        assert table.read(spark).count() == n
    spark.sql("DROP TABLE replaced_twice")
