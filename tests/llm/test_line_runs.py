"""Stored runs of line hashes are merged where they lie."""

from __future__ import annotations

from pyspark.sql import functions as F

from metrotally.llm import line_copies


def batch(spark, first: int):
    """Ten documents whose lines overlap with those of the batches before and after."""
    rows = [(first + i, "\n".join(f"line number {first + i + k:05d}" for k in range(4))) for i in range(10)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_batches_keep_each_line_once_through_compaction(spark):
    runs, kept = [], []
    for at in range(0, 60, 10):
        left, runs = line_copies.drop_seen_lines(batch(spark, at), runs)
        kept += [line for row in left.collect() for line in row.text.split("\n") if line]
    assert sorted(kept) == [f"line number {n:05d}" for n in range(63)]
    assert [run.level for run in runs] == [1, 0, 0]


def test_stored_runs_are_not_shuffled_and_survive_the_catalog(spark):
    hashes = spark.range(500).select(F.col("id").alias("h1"), (-F.col("id")).alias("h2"), F.lit(1).cast("long").alias("doc"))
    runs = [line_copies.write_run(hashes.where(F.col("id") % 5 == k), 0) for k in (0, 1)]
    spark.sql(f"DROP TABLE {line_copies.table_name(runs[0])}")
    new = hashes.groupBy("h1", "h2").agg(F.min("doc").alias("doc"))
    left = line_copies.unseen(new, runs)
    assert {row.h1 for row in left.collect()} == {n for n in range(500) if n % 5 > 1}
    plan = left._jdf.queryExecution().sparkPlan().toString() + left._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 1
