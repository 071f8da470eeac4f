"""From raw documents to a training mix, in five stages.

Each stage reads what the one before it wrote, so a run that breaks off can
go on from the last finished stage.

    from corpus_pipeline import run
    mix = run(spark, "/data/corpus")  # the folder holds documents.parquet and benchmark.parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrotally.llm.benchmark_overlap import benchmark_overlaps
from metrotally.llm.language import held_out, in_known_language, train
from metrotally.llm.line_copies import drop_repeated_lines
from metrotally.llm.mixing import mix, rotating_targets, sized
from metrotally.llm.near_copies import near_copy_groups
from metrotally.llm.tables import WORD, broadcast_ids, read_table, stored

ROW = "_row_number"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row, stored so that it stays the same."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of numbered ``docs`` whose number is not in ``rows``, without the numbers."""
    return docs.join(broadcast_ids(stored(rows.select(ROW).distinct(), "dropped")), ROW, "left_anti").drop(ROW)


def by_number(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of numbered ``docs``, with the number as doc_id."""
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents whose text is in some language of the labelled ones, not in others or none."""
    return in_known_language(docs, train(docs.where(~held_out(F.col("doc_id")))))


def first_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep every line only in the first document that has it; drop documents without a word left."""
    kept = drop_repeated_lines(docs).where(F.col("text").rlike(WORD))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of every group of near copies: the smallest doc_id, and one row of it.

    Rows without doc_id come last.
    """
    rows = numbered(docs)
    groups = near_copy_groups(by_number(rows), width=5, percent=80).select(F.col("doc_id").alias(ROW), "component_id")
    placed = stored(groups.join(rows.select(ROW, "doc_id"), ROW), "groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = placed.groupBy("component_id").agg(F.min(order)[ROW].alias("first"))
    return without(rows, placed.join(first, "component_id").where(F.col(ROW) != F.col("first")))


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items.

    The verdict follows from the text alone, so two hashes of it tell which
    rows go, and no numbered copy of the documents is stored.
    """
    hashes = [F.xxhash64(docs["text"]), F.xxhash64(F.lit(1), docs["text"])]
    by_text = docs.select(F.struct(hashes[0].alias("h1"), hashes[1].alias("h2")).alias("doc_id"), "text")
    found = benchmark_overlaps(by_text, read_table(spark, source_dir, "benchmark"))
    out = stored(found.select("doc_id.h1", "doc_id.h2").distinct(), "benchmark-texts")
    return docs.join(broadcast_ids(out), (hashes[0] == out["h1"]) & (hashes[1] == out["h2"]), "left_anti")


def weighted_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mix the sources to their target weights; ``uses`` says how often to train on a document."""
    return mix(sized(docs), rotating_targets).withColumn("uses", F.size("used_for")).where("uses > 0").select(
        *docs.columns, "uses")


STAGES = [
    ("language", known_language),
    ("line copies", first_lines),
    ("near copies", one_of_each_group),
    ("benchmark passages", no_benchmark_passages),
    ("source mix", weighted_mix),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir`` and return the mix."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
