"""Groups of documents with nearly the same word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold.  The join finds every link that matters for the groups,
without comparing all pairs:

1. Documents with equal sets form one class; only classes are compared.
2. Shingles are ordered from rare to frequent.  Two similar sets must share
   at least k of their first ``n - ceil(t * n) + k`` shingles.  Each class
   picks its own k: frequent shingles in its prefix promise many candidates,
   and then a longer prefix with more required matches is cheaper.
3. Every list of classes that share a prefix shingle is compared with one
   pivot, the class with the fewest rarer shingles.  That joins groups
   of copies at a cost linear in their size.
4. Only classes that still lie in different groups are paired with each
   other, and verified once enough prefix shingles match.

Frequencies come from a table of hashed counts over all shingles.  Its size
is fixed, and it only decides the order, never the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrotally.llm.components import connected_components
from metrotally.llm.shingles import shingle_hashes, text_chunks
from metrotally.llm.tables import broadcast_ids, read_table, stored

BUCKET_BITS = 18
PROFILE_BITS = 6
MOST_MATCHES = 4


def buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def count_buckets(docs: DataFrame, width: int) -> np.ndarray:
    """How many (document, shingle) pairs fall into each hash bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for batch in batches:
            for _, raw, offsets in text_chunks(batch.column(0)):
                total += np.bincount(
                    buckets(np.concatenate(list(shingle_hashes(raw, offsets, width)))), minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counted = rows.toArrow()  # at most 2**BUCKET_BITS rows
    table = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    table[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return table


def prefix(shingles: np.ndarray, frequency: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """A set's rarest shingles, and how many of them a similar set must share.

    ``frequency`` estimates how many other sets hold a shingle of each bucket.
    Pairing with an entry of their lists costs one unit.  A candidate that is
    verified costs a fifth of the set's size, but only one in a hundred passes
    the bounds on size and place.  A candidate needs k matches, so asking for k
    divides the number of candidates by about k.
    """
    n = len(shingles)
    needed = -(-percent * n // 100)
    others = frequency[buckets(shingles)]
    order = np.lexsort((shingles, others))
    listed = np.cumsum(others[order])
    options = range(1, min(MOST_MATCHES, needed) + 1)
    matches = min(options, key=lambda k: listed[n - needed + k - 1] * (1 + n / 500 / k))
    return shingles[order[: n - needed + matches]], matches


def digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def list_column(arrays: list[np.ndarray]) -> pa.Array:
    values = np.concatenate([np.empty(0, dtype=np.uint64), *arrays], dtype=np.uint64, casting="unsafe").view(np.int64)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)]).astype(np.int32), pa.array(values))


def profile(shingles: np.ndarray) -> np.ndarray:
    """How many shingles have each value of their top bits; two sets share at most the smaller counts."""
    return np.bincount((shingles >> np.uint64(64 - PROFILE_BITS)).astype(np.int64), minlength=1 << PROFILE_BITS)


SIGNED = "doc_id long, n_shingles long, digest binary, matches int, prefix array<long>, profile array<long>"


def sign(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Size, digest and prefix of every document's shingle set."""
    counts = count_buckets(docs, width)
    shared = docs.sparkSession.sparkContext.broadcast(np.maximum(counts - int(np.median(counts)), 0))

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, raw, offsets in text_chunks(batch.column(1)):
                sets = list(shingle_hashes(raw, offsets, width))
                prefixes = [prefix(s, shared.value, percent) if len(s) else (s, 0) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([digest(s) for s in sets], pa.binary()),
                    pa.array([k for _, k in prefixes], pa.int32()),
                    list_column([p for p, _ in prefixes]),
                    list_column([profile(s) for s in sets]),
                ], ["doc_id", "n_shingles", "digest", "matches", "prefix", "profile"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(signatures, SIGNED)


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """(digest, shingles) of every different shingle set."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, raw, offsets in text_chunks(batch.column(0)):
                found = list(shingle_hashes(raw, offsets, width))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([digest(s) for s in found], pa.binary()), list_column(found)], ["digest", "shingles"])

    return docs.select("text").mapInArrow(sets, "digest binary, shingles array<long>")


def needed() -> F.Column:
    return F.least("a.matches", "b.matches")


def may_link(percent: int) -> F.Column:
    """Whether classes a and b, which share a shingle, can be similar enough.

    ``at`` is the shingle's place in each set's order.  If it is among the
    first ones that they share, as many as are ``needed``, they cannot share
    more than what follows it and the few before.
    """
    sizes = F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * percent
    most = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at")) + needed() - 1
    return sizes & close(most, F.col("a.n") + F.col("b.n"), percent)


def close(shared: F.Column, sizes: F.Column, percent: int) -> F.Column:
    """Whether ``shared`` is ``percent`` of the union of two sets whose sizes add up to ``sizes``."""
    return shared * (100 + percent) >= sizes * percent


def verified(pairs: DataFrame, signed: DataFrame, classes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose shingle sets are similar enough.

    The profiles rule out most pairs that only share a passage.  For the
    others, texts are read again for their full sets.
    """
    profiles = [signed.select(F.col("row").alias(x), F.col("profile").alias(f"profile_{x}")) for x in "ab"]
    least = F.zip_with("profile_a", "profile_b", lambda a, b: F.least(a, b))
    both = F.concat("profile_a", "profile_b")
    shared, sizes = (F.aggregate(x, F.lit(0).cast("long"), lambda total, n: total + n) for x in (least, both))
    pairs = stored(
        pairs.join(profiles[0], "a").join(profiles[1], "b").where(close(shared, sizes, percent)).select("a", "b"), "pairs")
    wanted = stored(
        pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(classes, "node")
        .select("node", "doc_id", "digest"), "compared")
    texts = docs.join(broadcast_ids(wanted.select("doc_id")), docs["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi")
    sets = stored(
        shingle_sets(texts, width).join(broadcast_ids(wanted.select("digest", "node")), "digest").select("node", "shingles"),
        "shingle-sets")
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
    shared = F.size(F.array_intersect("left", "right"))
    compared = both.select("a", "b", shared.alias("shared"), (F.size("left") + F.size("right")).alias("sizes"))
    return stored(compared.where(close(F.col("shared"), F.col("sizes"), percent)).select("a", "b"), "verified")


def near_copy_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a shingle similarity of ``percent`` or more.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that
    links reach, for every row of ``docs``.  Null, empty and blank texts have
    no shingles and no links.  Rows that repeat a doc_id are compared by their
    own texts; a row without doc_id takes part in links but names no group.
    """
    signed = stored(sign(docs, width, percent).withColumn("row", F.monotonically_increasing_id()), "signatures")
    classes = stored(
        signed.where("n_shingles > 0").groupBy("digest").agg(F.min("row").alias("node"), F.min("doc_id").alias("doc_id")),
        "classes")

    first = signed.join(broadcast_ids(classes.select(F.col("node").alias("row"))), "row", "left_semi")
    postings = first.select(F.col("row").alias("node"), F.posexplode("prefix").alias("at", "shingle"))
    repeated = postings.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1").select("shingle")
    sizes = signed.select(F.col("row").alias("node"), F.col("n_shingles").alias("n"), "matches")
    active = stored(postings.join(repeated, "shingle").join(sizes, "node"), "postings")

    # The pivot has the fewest rarer shingles before the common one.
    pivots = active.groupBy("shingle").agg(F.min(
        F.struct((F.col("at") / F.col("n")).alias("rare"), "node", "n", "at", "matches")).alias("pivot")).select("shingle", "pivot.*")
    to_pivot = active.alias("a").join(pivots.alias("b"), F.col("a.shingle") == F.col("b.shingle")).where(
        (F.col("a.node") != F.col("b.node")) & may_link(percent)).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
    links = verified(to_pivot, signed, classes, docs, width, percent)
    groups = connected_components(links)

    placed = active.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low < high").join(pivots.select("shingle", F.col("node").alias("pivot")), "shingle").select("shingle", "pivot")
    open_lists = stored(placed.join(mixed, "shingle").where("node != pivot"), "open-lists")
    across = open_lists.alias("a").join(open_lists.alias("b"), F.col("a.shingle") == F.col("b.shingle")).where(
        (F.col("a.node") < F.col("b.node")) & (F.col("a.component") != F.col("b.component")) & may_link(percent))
    pairs = across.groupBy(F.col("a.node").alias("a"), F.col("b.node").alias("b")).agg(
        F.count("*").alias("shared"), F.min(needed()).alias("needed")).where("shared >= needed")
    groups = connected_components(links.union(verified(pairs, signed, classes, docs, width, percent)))

    members = classes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = members.join(names, "component").select("digest", "component_id")
    return signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def documents_by_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_copy_groups(read_table(spark, source_dir, "documents"), width=3, percent=90)
