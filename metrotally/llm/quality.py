"""Quality rules whose limits adapt to each language and source.

Fixed limits on, say, word length misjudge languages and sources that differ
from the ones they were tuned on.  Here a document is compared with its own
peers: quantile sketches summarise every measure per language and source, and
a document is out when a measure lies far beyond the quartiles of its group.
A sketch counts values by size class.  Sketches merge by adding counts, so the
limits of small groups lean on those of the whole language and of all documents
without another pass over the texts, and every run gives the same limits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrotally.llm.shingles import BASE, BYTE_TERMS, IS_SEPARATOR, mix, text_chunks, word_hashes
from metrotally.llm.tables import broadcast_ids, read_table, stored

WINDOW = 5
SYMBOLS = np.frombuffer(b"#*$%&|<>", dtype=np.uint8)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: np.ndarray) -> int:
    """Words inside windows of five words that occur at least twice in ``words``."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    windows = np.zeros(n, dtype=np.uint64)
    for k in range(WINDOW):
        windows = windows * np.uint64(BASE) + words[k:k + n]
    _, which, times = np.unique(mix(windows), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    return int(np.minimum(np.diff(starts, append=len(words)), WINDOW).sum()) if len(starts) else 0


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def measure(docs: DataFrame) -> DataFrame:
    """Counts of every whole text, next to the other columns of ``docs``; null texts count as empty.

    n_words and word_chars (characters in words), n_symbols (of ``#*$%&|<>``),
    n_dup_lines and n_repeat_words (see the functions above).
    """
    others = [c for c in docs.columns if c not in ("text", *COUNTS)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for first, raw, offsets in text_chunks(texts):
                n = len(offsets) - 1
                words, rows = word_hashes(raw, offsets, BYTE_TERMS)
                characters = ((raw & 0xC0) != 0x80) & ~IS_SEPARATOR[raw]
                sums = [np.add.reduceat(mask.astype(np.int64), offsets[:-1]) for mask in (characters, np.isin(raw, SYMBOLS))]
                columns = [
                    np.diff(rows), *sums,
                    np.array([repeated_lines(t or "") for t in texts.slice(first, n).to_pylist()]),
                    np.array([repeated_words(words[a:b]) for a, b in zip(rows[:-1], rows[1:], strict=True)]),
                ]
                kept = batch.slice(first, n).columns[:-1]
                yield pa.RecordBatch.from_arrays(
                    [*kept, *(pa.array(c.astype(np.int64)) for c in columns)], [*others, *COUNTS])

    schema = docs.select(*others, *(F.lit(0).cast("long").alias(c) for c in COUNTS)).schema
    return docs.select(*others, "text").mapInArrow(count, schema)


def ratios() -> dict[str, F.Column]:
    """The measures that are compared within a group, from the counts."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "word_length": F.col("word_chars") / words,
        "symbols": F.col("n_symbols") / words,
        "repeats": F.col("n_repeat_words") / words,
        "repeated_lines": F.col("n_dup_lines") / words,
    }


#: The least distance of a limit from the nearest quartile, for groups whose members hardly differ.
SLACK = {"word_length": 1.0, "symbols": 0.1, "repeats": 0.1, "repeated_lines": 0.02}


#: Each size class of a sketch reaches this much further than the one before, so a quartile is off by less.
CLASS_WIDTH = 0.02


def sketches(measured: DataFrame) -> DataFrame:
    """Every measure of every language and source as counts by size class, with the least and greatest value of each."""
    values = F.explode(F.create_map(*(part for name, ratio in ratios().items() for part in (F.lit(name), ratio))))
    size_class = F.floor(F.log("value") / math.log(1 + CLASS_WIDTH))  # null for 0
    return measured.select("lang", "source", values.alias("measure", "value")).groupBy(
        "lang", "source", "measure", size_class.alias("size_class")
    ).agg(F.count("*").alias("n"), F.min("value").alias("least"), F.max("value").alias("greatest"))


def quartiles(counted: DataFrame, *keys: str) -> DataFrame:
    """One row per ``keys`` from merged sketches: size, and low_ and high_ quartile of every measure.

    The low one is the least value of its size class and the high one the
    greatest, so the true quartiles never lie outside.
    """
    merged = counted.groupBy(*keys, "measure", "size_class").agg(
        F.sum("n").alias("n"), F.min("least").alias("least"), F.max("greatest").alias("greatest"))
    # A window holds one row per size class, however many documents there are.
    whole = Window.partitionBy(*keys, "measure")
    placed = merged.withColumns({"upto": F.sum("n").over(whole.orderBy("size_class")), "size": F.sum("n").over(whole)})
    found = []
    for name in ratios():
        for prefix, value, share in (("low", "least", 0.25), ("high", "greatest", 0.75)):
            reached = (F.col("measure") == name) & (F.col("upto") >= F.col("size") * share)
            found.append(F.min(F.when(reached, F.col(value))).alias(f"{prefix}_{name}"))
    return placed.groupBy(*keys).agg(F.max("size").alias("size"), *found)


def group_limits(measured: DataFrame, spread: float = 3.0, half: int = 200) -> DataFrame:
    """(lang, source, low_*, high_*) for every language and source.

    Limits lie ``spread`` interquartile ranges beyond the quartiles.  They are
    averaged with those of the language, and these with those of all
    documents; a group's own count as much as the wider ones at ``half``
    documents, and more the larger it is.  That only widens a group's own limits.
    """
    names = list(ratios())
    counted = stored(sketches(measured), "sketches")

    def group(name: str, *keys: str) -> DataFrame:
        found = quartiles(counted, *keys)
        return found.select(*keys, F.struct(*(c for c in found.columns if c not in keys)).alias(name))

    languages = group("whole_lang", "lang").withColumnRenamed("lang", "of")
    wider = group("own", "lang", "source").join(languages, F.col("lang").eqNullSafe(F.col("of"))).join(
        F.broadcast(group("whole")))  # one row

    def limit(group: str, name: str, side: int) -> F.Column:
        low, high = F.col(f"{group}.low_{name}"), F.col(f"{group}.high_{name}")
        return (high if side > 0 else low) + side * F.greatest((high - low) * spread, F.lit(SLACK[name]))

    def leaning(group: str, own: F.Column, wide: F.Column) -> F.Column:
        size = F.col(f"{group}.size")
        return (own * size + wide * half) / (size + half)

    limits = []
    for name in names:
        for side, prefix, wider_of in ((-1, "low", F.least), (1, "high", F.greatest)):
            own, language, everything = (limit(group, name, side) for group in ("own", "whole_lang", "whole"))
            blended = leaning("own", own, leaning("whole_lang", language, everything))
            limits.append(wider_of(own, blended).alias(f"{prefix}_{name}"))
    return wider.select("lang", "source", *limits)


def judge(measured: DataFrame, fewest_words: int = 10, most_repeated: int = 20) -> DataFrame:
    """Add base_failed and kept to documents from ``measure``.

    base_failed: fewer than ``fewest_words`` words, or more than
    ``most_repeated`` per cent of them in repeated windows.  kept: not failed
    and every measure within the limits of the document's language and source;
    null is a language and a source of its own.  Limits come from documents
    that pass the base rules, so junk does not widen them.
    """
    failed = (F.col("n_words") < fewest_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * most_repeated)
    judged = measured.withColumn("base_failed", failed)
    limits = stored(group_limits(judged.where("not base_failed")), "limits").withColumnsRenamed({"lang": "of", "source": "from"})
    joined = judged.join(
        broadcast_ids(limits, 100_000), F.col("lang").eqNullSafe(F.col("of")) & F.col("source").eqNullSafe(F.col("from")), "left")
    within = F.lit(True)
    for name, value in ratios().items():
        within &= value.between(F.col(f"low_{name}"), F.col(f"high_{name}"))
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False))).select(
        *judged.columns, "kept")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "lang", "source", "text")
    return judge(stored(measure(docs), "measures")).select("doc_id", *COUNTS, "base_failed", "kept")
