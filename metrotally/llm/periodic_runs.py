"""Find stretches of text that repeat a few words over and over.

A run is a stretch of words with a smallest period, at least two periods long,
that no neighbouring word extends.  Every run holds a Lyndon word of one
period's length that is the longest one from its place, under the order of the
words or under the reverse order.  The first phase of Baier's suffix sorting
gives the longest Lyndon words directly; common extensions to both sides turn
them into runs.

Documents are independent, so Spark only has to spread them.  Only words in
sequences that occur twice in their document can belong to a run; all others
are left out before the sorting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrotally.llm.shingles import BASE, BYTE_TERMS, mix, sequence_names, text_chunks, word_hashes

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def lyndon_lengths(words: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word from each place of ``words``, numbered from 0 without gaps.

    Places start in groups by word.  From the highest group down, each place
    lends its Lyndon word to the nearest place to its left in a lower group.
    Places that gain more words, or higher ones, move further up.
    """
    group = words.tolist()
    n_groups = max(group, default=-1) + 1
    members: list[list[int]] = [[] for _ in range(n_groups)]
    for place, word in enumerate(group):
        members[word].append(place)
    below = list(range(-1, n_groups - 1))
    above = list(range(1, n_groups + 1))
    length = [1] * len(group)
    left = list(range(-1, len(group) - 1))
    done = [False] * len(group) + [False]  # the last one stands for the place before the first
    current = n_groups - 1
    while current >= 0:
        places = [i for i in members[current] if group[i] == current]
        members[current] = []
        for i in places:
            done[i] = True
        gained: dict[int, int] = {}
        for i in places:
            j = left[i]
            while done[j]:
                j = left[j]
            left[i] = j
            if j >= 0:
                gained[j] = gained.get(j, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for j, times in gained.items():
            moved.setdefault((times, group[j]), []).append(j)
        for times, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            new, longer = len(members), times * length[places[0]]
            members.append(moved[times, old])
            for j in members[new]:
                group[j] = new
                length[j] += longer
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
        current = below[current]
    return np.array(length, dtype=np.int64)


class Extensions:
    """How far equal words go on from two places, to the right or to the left."""

    def __init__(self, words: np.ndarray, longest: int):
        self.levels = sequence_names(words, longest)

    def right(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from places ``a`` < ``b`` on."""
        found, last = np.zeros_like(a), len(self.levels[0]) - 1
        for k, level in reversed(list(enumerate(self.levels))):
            at = b + found
            found += ((at + (1 << k) <= last + 1) & (level[np.minimum(a + found, last)] == level[np.minimum(at, last)])) << k
        return found

    def left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words that end just before places ``a`` < ``b``."""
        found = np.zeros_like(a)
        for k, level in reversed(list(enumerate(self.levels))):
            at = a - found - (1 << k)
            found += ((at >= 0) & (level[np.maximum(at, 0)] == level[np.maximum(b - found - (1 << k), 0)])) << k
        return found


def repeated_stretches(words: np.ndarray, rows: np.ndarray, width: int) -> np.ndarray:
    """Which words lie in a sequence of ``width`` words that occurs twice in its row.

    ``rows`` are the offsets of the rows.  Equal hashes of different sequences
    can only mark too many words.
    """
    n = len(words) - width + 1
    if n < 2:
        return np.zeros(len(words), dtype=bool)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    rolled = mix(row[:n].astype(np.uint64))
    for k in range(width):
        rolled = rolled * np.uint64(BASE) + words[k:k + n]
    inside = np.flatnonzero(row[:n] == row[width - 1:])
    order = inside[np.argsort(rolled[inside], kind="stable")]
    same = rolled[order[1:]] == rolled[order[:-1]]
    twice = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + width, -1)
    return np.cumsum(edges[:-1]) > 0


def find_runs(words: np.ndarray, rows: np.ndarray, shortest: int) -> np.ndarray:
    """[start, length, period] of all runs of at least ``shortest`` words, ordered; starts count from the first row.

    A run of n words with period p has n - p equal words p apart, at least
    half of ``shortest``, and they cover the run.
    """
    marked = repeated_stretches(words, rows, max((shortest + 1) // 2, 1))
    first = np.zeros(len(words), dtype=bool)
    first[rows[:-1][np.diff(rows) > 0]] = True
    kept = np.flatnonzero(marked)
    if not len(kept):
        return np.empty((0, 3), dtype=np.int64)
    # The lowest number parts the stretches, so that no Lyndon word or extension crosses from one to the next.
    starts = np.flatnonzero(first[kept] | (np.diff(kept, prepend=-2) > 1))
    codes = np.insert(np.unique(words[kept], return_inverse=True)[1] + 1, starts, 0)
    origin = np.insert(kept, starts, -1)
    codes, origin = np.append(codes, 0), np.append(origin, -1)
    places = np.flatnonzero(origin >= 0)
    extensions = Extensions(codes, int(np.diff(np.append(starts, len(kept))).max()))
    found = []
    for ranks in (codes, np.where(codes > 0, codes.max() + 1 - codes, 0)):
        period = lyndon_lengths(ranks)[places]
        start = places - extensions.left(places, places + period)
        length = places + period + extensions.right(places, places + period) - start
        good = length >= np.maximum(2 * period, shortest)
        found.append(np.column_stack([origin[start], length, period])[good])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> str:
    """``words`` joined by spaces, with each run cut down to its first period."""
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)).decode()


def periodic_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row of ``docs`` (doc_id, text).

    ``runs`` has start (in words, from 0), length and smallest period of every
    run of at least ``shortest`` words, ordered by start and period.
    ``collapsed`` is the text with single spaces and only the first period of
    each run.  Null and empty texts have no words and no runs.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, raw, offsets in text_chunks(batch.column(1)):
                words, rows = word_hashes(raw, offsets, BYTE_TERMS)
                runs = find_runs(words, rows, shortest)
                row = np.searchsorted(rows, runs[:, 0], side="right") - 1
                ends = np.searchsorted(row, np.arange(len(rows)))
                runs[:, 0] -= rows[row]
                texts = []
                for i in range(len(rows) - 1):
                    split = raw[offsets[i]:offsets[i + 1]].tobytes().split()
                    own = runs[ends[i]:ends[i + 1]]
                    texts.append(collapse(split, own) if len(own) else b" ".join(split).decode())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(texts)),
                    pa.array(np.diff(rows)),
                    pa.ListArray.from_arrays(
                        pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(RUN))),
                    pa.array(texts, pa.string()),
                ], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, FOUND)


def run_digests(found: DataFrame) -> DataFrame:
    """One row per document of ``periodic_runs``: its longest run, and digests of all runs and of the collapsed text."""
    longest = F.get(F.array_sort("runs", lambda a, b: F.when(a["length"] != b["length"], F.sign(b["length"] - a["length"]))
                                 .when(a["start"] != b["start"], F.sign(a["start"] - b["start"]))
                                 .otherwise(F.sign(a["period"] - b["period"])).cast("int")), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
