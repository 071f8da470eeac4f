"""Find passages of benchmark items in documents, even with some words replaced.

A mask says which words of a window count; the others may differ.  Windows of
documents and items whose masked hashes agree are hits.  Around each hit, the
item is laid over the document word by word, and the document is reported if
enough words agree within some stretch.

Documents and items are hashed at every word with every mask.  The masks are
chosen so that, however a fifth of the words in a stretch of twelve to twenty
is replaced, one of them still fits between the replaced words.  Items of
fewer than twelve words are found by a hash of all their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrotally.llm.tables import ascii_lower, broadcast_ids, read_table, stored

SPACE = r"[\x20\x09-\x0D]+"
MASKS = ["1110111", "111000001011", "10110001011"]
SHORTEST = 12  # words of an item that masks can find with a fifth of them replaced


def words(text: Column) -> Column:
    return F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SPACE), lambda w: w != "")


def masked_hash(mask: str) -> Column:
    """The hash of the window at word ``at`` of ``hashes``; null if it ends after the text."""
    counted = (F.get("hashes", F.col("at") + k) for k, bit in enumerate(mask) if bit == "1")
    return F.when(F.col("at") + len(mask) <= F.size("hashes"), F.xxhash64(F.lit(int(mask, 2)), *counted))


def seeds(texts: DataFrame, name: str, masks: list[str]) -> DataFrame:
    """(``name``, at, seed) for every window of every row of ``texts`` (``name``, words) with every mask."""
    hashed = texts.select(name, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    # Without "outer", Spark would filter by the size of the hashes first, and split every text twice.
    placed = hashed.select(name, "hashes", F.posexplode_outer("hashes").alias("at", "word"))
    return placed.select(name, "at", F.explode(F.array(*map(masked_hash, masks))).alias("seed")).where("seed is not null")


def find_hits(texts: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, shift): where words of items and documents agree; shift is the document's word below the item's first."""
    known = broadcast_ids(stored(
        seeds(items.where(F.size("words") >= SHORTEST), "item_id", MASKS).withColumnRenamed("at", "item_at").distinct(), "item-seeds"))
    hits = seeds(texts, "doc_id", MASKS).join(known, "seed").select(
        "doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()

    sizes = items.select(F.size("words").alias("n")).where(F.col("n").between(1, SHORTEST - 1)).distinct()
    for n in sorted(r.n for r in sizes.collect()):  # fewer than SHORTEST rows
        whole = stored(seeds(items.where(F.size("words") == n), "item_id", ["1" * n]).select("item_id", "seed"), "short-items")
        hits = hits.union(seeds(texts, "doc_id", ["1" * n]).join(broadcast_ids(whole), "seed").groupBy("doc_id", "item_id").agg(
            F.min("at").alias("shift")))
    return hits


def benchmark_overlaps(docs: DataFrame, items: DataFrame, stretch: int = 20, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, doc_at, n_words, n_equal): items found in documents.

    ``items`` has item_id and text.  An item counts as found where, in some
    stretch of ``stretch`` consecutive words (or the whole item, if shorter),
    ``percent`` of them equal the document's words at one alignment.  doc_at
    is the document's word below the item's first one, n_words how many words
    overlap there and n_equal how many agree; one row for each document and
    item, with the best alignment.  Every item with 80 per cent or more equal
    words in a stretch of 20 is found; items of fewer than twelve words only
    where all their words are equal.  Texts without a word are never found.
    Rows without an id are left out.
    """
    known = stored(
        items.where("item_id is not null").groupBy("item_id", "text").agg(F.first(words(F.col("text"))).alias("words"))
        .select("item_id", "words"), "items")
    texts = docs.where("doc_id is not null").select("doc_id", words(F.col("text")).alias("words"))
    hits = stored(find_hits(texts, known), "hits")

    ids = hits.select(F.col("doc_id").alias("hit_id")).distinct()
    texts = docs.join(broadcast_ids(stored(ids, "hit-documents")), F.col("doc_id") == F.col("hit_id"), "left_semi")
    laid = hits.join(texts.select("doc_id", words(F.col("text")).alias("text_words")), "doc_id").join(known, "item_id")
    begin = F.greatest(-F.col("shift"), F.lit(0))
    n = F.least(F.size("words"), F.size("text_words") - F.col("shift")) - begin
    compared = stored(laid.select("doc_id", "item_id", "shift", F.size("words").alias("whole"), F.transform(
        F.arrays_zip(F.slice("words", begin + 1, n).alias("a"), F.slice("text_words", begin + F.col("shift") + 1, n).alias("b")),
        lambda x: F.when(x["a"] == x["b"], 1).otherwise(0)).alias("equal")), "alignments")
    width = F.least(F.lit(stretch), "whole")
    best = F.array_max(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("equal") - width + 1, F.lit(1))),
        lambda at: F.aggregate(F.slice("equal", at, width), F.lit(0), lambda total, e: total + e)))
    found = compared.where(best * 100 >= width * percent).select(
        "doc_id", "item_id", F.greatest("shift", F.lit(0)).alias("doc_at"), F.size("equal").alias("n_words"),
        F.aggregate("equal", F.lit(0), lambda total, e: total + e).alias("n_equal"))
    return found.groupBy("doc_id", "item_id").agg(
        F.max_by(F.struct("doc_at", "n_words", "n_equal"), F.struct("n_equal", -F.col("doc_at"))).alias("best")).select(
        "doc_id", "item_id", "best.*")


def document_benchmark_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the items."""
    return benchmark_overlaps(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
