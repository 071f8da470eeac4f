"""Remove passages that earlier documents have, word for word.

Every place in a text starts a suffix.  Suffixes that begin with the same
``least`` words hang below one node of a suffix tree, at least ``least`` words
deep, so the deep inner nodes are the passages that repeat.  One tree over all
texts would fit no memory.  It is therefore split into subtrees that do:

* Suffixes meet in a group by a short sequence out of their first ``least``
  words, the one with the lowest hash.  Neighbouring suffixes mostly have the
  same one and travel as one stretch of text instead of a text each.
* Groups that only one document reaches have no repeats and are never sent.
* Groups of more than ``most_words`` words, such as common phrases, are split by
  longer prefixes: all first ``least`` words.  Such a group is a node by itself,
  and its first document a minimum that Spark aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrotally.llm.shingles import BASE, BASE_INVERSE, BYTE_TERMS, mix, powers, sequence_names, text_chunks, word_hashes
from metrotally.llm.tables import broadcast_ids, read_table, stored

SHORT = 8  # words in the sequence that brings suffixes together
MOST_WORDS = 1 << 19
KEY = ["doc", "version"]
NO_ID = 2**63 - 1


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each place on, as far as there are so many."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * powers(BASE, len(words) + 1)[:-1], dtype=np.uint64)])
    n = max(len(words) - width + 1, 0)
    return mix((sums[width:] - sums[:n]) * powers(BASE_INVERSE, len(words) + 1)[:n])


def stretches(words: np.ndarray, rows: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Neighbouring suffixes of one row with the same lowest short sequence: (row, first, number, lowest)."""
    width = min(SHORT, least)
    n = len(words) - least + 1
    if n < 1:
        return (np.empty(0, dtype=np.int64),) * 4
    low, seen, span = sequence_hashes(words, width), 1, least - width + 1
    while seen < span:
        step = min(seen, span - seen)
        low, seen = np.minimum(low[:-step], low[step:]), seen + step
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    places = np.flatnonzero(row[:n] == row[least - 1:])
    low, row = low[places].view(np.int64), row[places]
    first = np.flatnonzero((np.diff(low, prepend=0) != 0) | (np.diff(row, prepend=-1) != 0))
    return row[first], places[first], np.diff(np.append(first, len(places))), low[first]


def hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all ``texts`` and the row offsets into them."""
    words, rows, n = [np.empty(0, dtype=np.uint64)], [np.zeros(1, dtype=np.int64)], 0
    for _, raw, offsets in text_chunks(texts):
        part, ends = word_hashes(raw, offsets, BYTE_TERMS)
        words.append(part)
        rows.append(ends[1:] + n)
        n += len(part)
    return np.concatenate(words), np.concatenate(rows)


def later_copies(words: np.ndarray, places: np.ndarray, docs: np.ndarray, least: int) -> np.ndarray:
    """Which of the suffixes at ``places`` share a node ``least`` words deep with a suffix of a smaller doc.

    Sorts the suffixes as the leaves of their tree: by their first words, then
    by doc.  A node's leaves are neighbours, its first doc leads them.
    """
    names = sequence_names(np.unique(words, return_inverse=True)[1], least)
    half, top = 1 << (len(names) - 1), names[-1].astype(np.int64)
    prefix = top[places] * (top.max(initial=0) + 1) + top[places + least - half]
    leaves = np.lexsort((docs, prefix))
    opens = np.diff(prefix[leaves], prepend=-1) != 0
    first = docs[leaves][np.flatnonzero(opens)][np.cumsum(opens) - 1]
    later = np.zeros(len(places), dtype=bool)
    later[leaves] = docs[leaves] > first
    return later


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches``, which are sorted by their first column, cut only where it changes."""
    held = None
    for batch in batches:
        held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        keys = held.column(0).to_numpy()
        last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last:
            yield held.slice(0, last)
            held = held.slice(last)
    if held is not None and held.num_rows:
        yield held


def short_sequences(texts: DataFrame, least: int) -> DataFrame:
    """(doc, version, low, n_words): which groups the suffixes of ``texts`` (doc, version, text) reach, with how many words."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, raw, offsets in text_chunks(batch.column(2)):
                row, _, number, low = stretches(*word_hashes(raw, offsets, BYTE_TERMS), least)
                at = pa.array(row + first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), pa.array(low), pa.array(number + least - 1)],
                    ["doc", "version", "low", "n_words"])

    return texts.mapInArrow(find, "doc long, version long, low long, n_words long")


def cut_stretches(texts: DataFrame, least: int) -> DataFrame:
    """The stretches of ``texts`` (doc, version, text, shared, large) in shared groups.

    Those of groups that fit in memory get the group as ``part``; those of
    ``large`` groups, which need not meet, a number that spreads them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, raw, offsets in text_chunks(batch.column(2)):
                words, rows = word_hashes(raw, offsets, BYTE_TERMS)
                row, start, number, low = stretches(words, rows, least)
                shared, large = (
                    batch.column(c).slice(first, len(offsets) - 1).flatten().to_numpy(zero_copy_only=False) for c in (3, 4))
                kept = np.isin(low, shared)
                row, start, number, low = row[kept], start[kept], number[kept], low[kept]
                split = np.isin(low, large)
                spread = mix(low.view(np.uint64) + start.astype(np.uint64) * np.uint64(BASE) + row.astype(np.uint64)).view(np.int64)
                edges = np.flatnonzero(np.diff(np.isin(raw, [9, 10, 11, 12, 13, 32]), prepend=True, append=True))
                texts = [raw[a:b].tobytes() for a, b in zip(
                    edges[2 * start], edges[2 * (start + number + least - 2) + 1], strict=True)]
                at = pa.array(row + first)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.where(split, spread, low)), batch.column(0).take(at), batch.column(1).take(at),
                    pa.array(start - rows[row]), pa.array(low), pa.array(split), pa.array(texts, pa.string()),
                ], ["part", "doc", "version", "start", "low", "split", "text"])

    return texts.mapInArrow(
        cut, "part long, doc long, version long, start long, low long, split boolean, text string")


def copies_in_groups(pieces: DataFrame, least: int) -> DataFrame:
    """Places whose first ``least`` words an earlier document has: (doc, version, start, number of places, ...).

    ``pieces`` are stretches sorted by part.  Those that are to be split only
    get the hashes of their suffixes' first words.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            split = table.column("split").to_numpy()
            for hashes_only in (False, True):
                rows = table.filter(pa.array(split == hashes_only)).combine_chunks()
                if not rows.num_rows:
                    continue
                words, ends = hashed(pa.concat_arrays(rows.column("text").chunks))
                number = np.diff(ends) - least + 1
                piece = np.repeat(np.arange(rows.num_rows), number)
                inside = np.arange(len(piece)) - np.repeat(np.cumsum(number) - number, number)
                places = ends[piece] + inside
                if hashes_only:
                    found = rows.select(["doc", "version", "start", "low"]).append_column("n", pa.array(number)).append_column(
                        "hashes", pa.ListArray.from_arrays(
                            pa.array(np.concatenate([[0], np.cumsum(number)]), pa.int32()),
                            pa.array(sequence_hashes(words, least)[places].view(np.int64))))
                else:
                    later = np.flatnonzero(later_copies(words, places, rows.column("doc").to_numpy()[piece], least))
                    first = np.flatnonzero((np.diff(places[later], prepend=-2) != 1) | (np.diff(piece[later], prepend=-1) != 0))
                    at = piece[later][first]
                    found = rows.select(["doc", "version"]).take(pa.array(at))
                    found = found.append_column(
                        "start", pa.array(rows.column("start").to_numpy()[at] + inside[later][first])).append_column(
                        "low", pa.nulls(len(at), pa.int64())).append_column(
                        "n", pa.array(np.diff(np.append(first, len(later))))).append_column(
                        "hashes", pa.nulls(len(at), pa.list_(pa.int64())))
                yield from found.combine_chunks().to_batches()

    return pieces.mapInArrow(find, "doc long, version long, start long, low long, n long, hashes array<long>")


def copied_places(texts: DataFrame, least: int, most_words: int = MOST_WORDS) -> DataFrame:
    """(doc, version, marks) of ``texts`` (doc, version, text): where ``least`` words start that a smaller doc has too.

    ``marks`` has the first place and the number of places of each stretch.
    """
    reached = stored(short_sequences(texts, least), "short-sequences")
    shared = stored(reached.groupBy("low").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.sum("n_words").alias("n"))
                    .where("first < last").select("low", (F.col("n") > most_words).alias("is_large")), "shared-sequences")
    groups = stored(reached.select(*KEY, "low").join(broadcast_ids(shared), "low").groupBy(*KEY).agg(
        F.collect_set("low").alias("shared"), F.collect_set(F.when(F.col("is_large"), F.col("low"))).alias("large")), "groups")
    pieces = cut_stretches(texts.join(groups, KEY).select(*KEY, "text", "shared", "large"), least)
    found = stored(copies_in_groups(pieces.repartition("part").sortWithinPartitions("part"), least), "places")

    single = found.where("hashes is not null").select(*KEY, "start", "low", F.posexplode("hashes").alias("at", "hash"))
    first = stored(single.groupBy("low", "hash").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
                   .select("low", "hash", "first"), "first-places")
    later = single.join(broadcast_ids(first), ["low", "hash"]).where("doc > first").select(
        *KEY, (F.col("start") + F.col("at")).alias("start"), F.lit(1).cast("long").alias("n"))
    return found.where("hashes is null").select(*KEY, "start", "n").union(later).groupBy(*KEY).agg(
        F.collect_set(F.struct("start", "n")).alias("marks"))


def drop_repeated_passages(docs: DataFrame, least: int = 50, most_words: int = MOST_WORDS) -> DataFrame:
    """Drop the words of ``docs`` in passages of at least ``least`` words that a document with a smaller doc_id has too.

    Returns every row with its other words, joined by single spaces, as text,
    and adds n_words (before) and n_removed; columns of these names are
    replaced.  Passages are looked for in the texts as given, not in what is
    left of them, and words must be equal to the letter.  Rows of one doc_id
    count as one document and lose nothing to each other; rows without doc_id
    count as the last one.  A null text has no words.
    """
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64("text").alias("version"), "text",
        F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_words", "n_removed"))).alias("row"))
    marked = rows.join(stored(copied_places(rows.select(*KEY, "text"), least, most_words), "marks"), KEY, "left").select("row", "text", "marks")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, sizes, removed = [], [], []
            for text, marks in zip(batch.column(1), batch.column(2), strict=True):
                words = (text.as_py() or "").encode().split()
                sizes.append(len(words))
                if marks.is_valid:
                    start, n = (marks.values.field(c).to_numpy() for c in (0, 1))
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + n + least - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                left.append(b" ".join(words))
                removed.append(sizes[-1] - len(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(left, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
                ["row", "text", "n_words", "n_removed"])

    schema = marked.select("row", "text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    result = marked.mapInArrow(drop, schema)
    return result.select(
        *(F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("n_words", "n_removed")),
        "n_words", "n_removed")


def document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once each passage of 50 words stays only where it came first."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
