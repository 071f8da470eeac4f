"""Keep conversations that begin alike in one prefix trie, so that a shared beginning is stored and trained on once.

The trie is a z-fast one.  It has a node wherever conversations part or end;
the turns between two nodes are the lower one's edge.  A hash table holds every
node under the hash of one of its beginnings, its handle: of all depths on the
edge, the one whose number is divisible by the highest power of two.  A new
conversation finds the deepest node that it goes through with one look at the
table for each bit of its length, not for each turn.

Conversations come in batches.  A batch looks up all of its conversations
together, one join a step, and then only touches the edges at which they leave
the trie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrotally.llm.shingles import BASE, BASE_INVERSE, mix, powers
from metrotally.llm.tables import stored

ROOT = "X''"
NODE = ["name", "parent", "skipped", "length", "before", "edge", "sizes"]


def beginnings(talks: DataFrame) -> DataFrame:
    """(conv_id, prefixes, sizes) of ``talks`` (conv_id, turns): hash and characters of the first 1, 2, ... turns."""
    role, text = (lambda turn, name=name: F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
    none = F.array().cast("array<long>")
    turns = talks.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.transform("turns", lambda t: F.xxhash64(role(t), text(t))), none).alias("h1"),
        F.coalesce(F.transform("turns", lambda t: F.xxhash64(F.lit(1), role(t), text(t))), none).alias("h2"),
        F.coalesce(F.transform("turns", lambda t: F.char_length(text(t)).cast("long")), none).alias("chars"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.diff(np.concatenate([[0], np.cumsum(pa.compute.list_value_length(batch.column(1)).to_numpy())]))
            ends = np.concatenate([[0], np.cumsum(n)]).astype(np.int32)
            start = np.repeat(ends[:-1], n)
            place, back = powers(BASE, len(start) + 1), powers(BASE_INVERSE, len(start) + 1)
            hashes = np.empty((len(start), 2), dtype=np.uint64)
            for k in (0, 1):
                terms = mix(batch.column(1 + k).flatten().to_numpy().view(np.uint64)) * place[:-1]
                sums = np.concatenate([[np.uint64(0)], np.cumsum(terms, dtype=np.uint64)])
                hashes[:, k] = mix((sums[1:] - sums[start]) * back[start])
            sizes = np.concatenate([[0], np.cumsum(batch.column(3).flatten().to_numpy())])
            names = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(start), [None, pa.py_buffer(hashes.tobytes())])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.ListArray.from_arrays(pa.array(ends), names.cast(pa.binary())),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(sizes[1:] - sizes[start])),
            ], ["conv_id", "prefixes", "sizes"])

    return turns.mapInArrow(add_up, "conv_id long, prefixes array<binary>, sizes array<long>")


def fattest(low: Column, high: Column) -> Column:
    """Of the numbers above ``low`` up to ``high``, the one divisible by the highest power of two."""
    return high.bitwiseAND(F.call_function("shiftleft", F.lit(-1), F.length(F.bin(low.bitwiseXOR(high))) - 1))


def deepest_nodes(paths: DataFrame, nodes: DataFrame, bits: int) -> DataFrame:
    """Add ``low``, the depth of the deepest node that each of ``paths`` (name, prefixes, ...) goes through; 0 is the root.

    ``bits`` is the number of bits of the longest path's length.
    """
    table = nodes.select(
        F.get("edge", fattest(F.col("skipped"), F.col("length")) - F.col("skipped") - 1).alias("handle"),
        F.col("name").alias("reached"), F.col("length").alias("reach"))
    state = paths.withColumns({"low": F.lit(0), "high": F.size("prefixes")})
    for _ in range(bits):
        middle, open_ = fattest(F.col("low"), F.col("high")), F.col("low") < F.col("high")
        asked = state.withColumn("middle", F.when(open_, middle)).withColumn(
            "handle", F.coalesce(F.get("prefixes", F.col("middle") - 1), "name"))
        through = F.coalesce(F.get("prefixes", F.col("reach") - 1) == F.col("reached"), F.lit(False))
        state = asked.join(table, "handle", "left").select(
            *paths.columns, F.when(through, F.col("reach")).otherwise(F.col("low")).alias("low"),
            F.when(open_ & ~through, F.col("middle") - 1).otherwise(F.col("high")).alias("high"))
    return state.drop("high")


def cut_edges(edges: DataFrame) -> DataFrame:
    """Nodes for ``edges`` that may overlap: one wherever they part or one of them ends."""
    steps = edges.select("name", F.inline(F.transform("edge", lambda x, i: F.struct(
        i.alias("at"), x.alias("step"), F.get("edge", i + 1).alias("next")))))
    cuts = steps.groupBy("step").agg(
        F.min("next").alias("least"), F.max("next").alias("most"), F.bool_or(F.col("next").isNull()).alias("ends")).where(
        "ends or least < most").select("step")
    places = steps.join(cuts, "step").groupBy("name").agg(F.array_sort(F.collect_set("at")).alias("cuts"))

    def node(at: Column, k: Column) -> Column:
        first = F.when(k > 0, F.get("cuts", k - 1) + 1).otherwise(0)
        return F.struct(
            F.get("edge", at).alias("name"), F.when(k > 0, F.get("edge", first - 1)).otherwise(F.col("parent")).alias("parent"),
            (F.col("skipped") + first).alias("skipped"), (F.col("skipped") + at + 1).alias("length"),
            F.when(k > 0, F.get("sizes", first - 1)).otherwise(F.col("before")).alias("before"),
            F.slice("edge", first + 1, at - first + 1).alias("edge"), F.slice("sizes", first + 1, at - first + 1).alias("sizes"))

    return edges.join(places, "name").select(F.inline(F.transform("cuts", node))).dropDuplicates(["name"])


def insert(nodes: DataFrame | None, paths: DataFrame, bits: int) -> DataFrame:
    """The trie ``nodes`` with a batch of different ``paths`` (name, prefixes, sizes) added."""
    found = paths.withColumn("low", F.lit(0)) if nodes is None else deepest_nodes(paths, nodes, bits)
    rest, low = F.size("prefixes") - F.col("low"), F.col("low")
    tails = stored(found.where(low < F.size("prefixes")).select(
        "name", F.when(low > 0, F.get("prefixes", low - 1)).otherwise(F.expr(ROOT)).alias("parent"),
        low.alias("skipped"), F.size("prefixes").alias("length"), F.when(low > 0, F.get("sizes", low - 1)).otherwise(0).alias("before"),
        F.slice("prefixes", low + 1, rest).alias("edge"), F.slice("sizes", low + 1, rest).alias("sizes")), "conversation-tails")
    if nodes is None:
        return stored(cut_edges(tails), "conversation-trie")
    left_at = tails.select(F.get("edge", F.lit(0)).alias("opening")).distinct()
    exits = stored(nodes.withColumn("opening", F.get("edge", F.lit(0))).join(left_at, "opening", "left_semi").select(*NODE), "exit-edges")
    return stored(nodes.join(exits.select("name"), "name", "left_anti").select(*NODE).union(
        cut_edges(tails.union(exits)).select(*NODE)), "conversation-trie")


def weighted(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """``nodes`` and the root with what lies below them: conv_id, n_convs, n_children, n_leaves, saved.

    ``ends`` (name, n, conv_id, prefixes) are the different conversations.
    """
    root = nodes.sparkSession.range(1).select(
        F.expr(ROOT).alias("name"), F.lit(None).cast("binary").alias("parent"), F.lit(-1).alias("skipped"), F.lit(0).alias("length"),
        F.lit(0).cast("long").alias("before"), F.array(F.expr(ROOT)).alias("edge"), F.array(F.lit(0).cast("long")).alias("sizes"))
    children = nodes.groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    every = stored(nodes.select(*NODE).union(root).join(children, "name", "left").fillna(0, "n_children"), "parents")

    route = ends.join(every.select("name", (F.col("n_children") == 0).cast("long").alias("leaf")), "name").select(
        F.col("name").alias("end"), "n", "conv_id", "leaf", F.explode(F.concat(F.array(F.expr(ROOT)), "prefixes")).alias("name"))
    own = (F.element_at("sizes", -1) - F.col("before")).alias("size")
    routes = stored(route.join(every.select("name", "length", own), "name"), "routes")
    below = routes.groupBy("name").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n").alias("n_convs"), F.sum("leaf").alias("n_leaves"),
        F.min(F.struct("conv_id", "end"))["end"].alias("owner"))
    # Each edge counts on one route that holds it, and from there towards the root for all nodes above.
    edge = F.when(F.col("owner") == F.col("end"), (F.col("n_convs") - 1) * F.col("size")).otherwise(0)
    upwards = Window.partitionBy("end").orderBy(F.desc("length"))
    saved = routes.select("name", "end", "length", "size").join(below.select("name", "owner", "n_convs"), "name").withColumn(
        "saved", F.sum(edge).over(upwards)).groupBy("name").agg(F.sum("saved").alias("saved"))
    return every.join(below.drop("owner"), "name").join(saved, "name")


def conversation_trie(talks: DataFrame, batches: int = 2) -> tuple[DataFrame, DataFrame]:
    """The trie of ``talks`` (conv_id, turns of role and text), one row for every different beginning, and who ends where.

    The first table has node (its hash), depth in turns, conv_id (the smallest
    one that begins so), parent_conv_id, n_convs, n_children, n_leaves
    (conversations' ends below that nothing follows) and saved_tokens, the
    characters that storing each turn once saves from here on.  The second has
    node and conv_id for every conversation.

    Null roles and texts count as empty.  A conversation without turns ends at
    the root, which stands at depth 0.  Rows without conv_id are no
    conversation; without any conversation both tables are empty.
    """
    paths = stored(beginnings(talks).withColumn("name", F.coalesce(F.get("prefixes", F.size("prefixes") - 1), F.expr(ROOT))), "beginnings")
    ends = stored(paths.groupBy("name").agg(
        F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.first("prefixes").alias("prefixes"), F.first("sizes").alias("sizes")), "ends")
    bits = (ends.agg(F.max(F.size("prefixes"))).first()[0] or 0).bit_length()
    nodes = None
    for k in range(batches):
        nodes = insert(nodes, ends.where(F.pmod(F.xxhash64("name"), F.lit(batches)) == k).select("name", "prefixes", "sizes"), bits)

    known = stored(weighted(nodes, ends), "weighted-trie")
    above = known.select(F.col("name").alias("parent"), F.col("conv_id").alias("above"))
    last = F.size("edge") - 1

    def turn(node: Column, at: Column) -> Column:
        passed = F.when(at > 0, F.get("sizes", at - 1)).otherwise(F.col("before")) - F.col("before")
        return F.struct(
            node.alias("node"), (F.col("skipped") + at + 1).cast("long").alias("depth"), F.col("conv_id").alias("conv_id"),
            F.when(at > 0, F.col("conv_id")).otherwise(F.col("above")).alias("parent_conv_id"), F.col("n_convs").alias("n_convs"),
            F.when(at < last, 1).otherwise(F.col("n_children")).alias("n_children"), F.col("n_leaves").alias("n_leaves"),
            (F.col("saved") - (F.col("n_convs") - 1) * passed).alias("saved_tokens"))

    return known.join(above, "parent", "left").select(F.inline(F.transform("edge", turn))), paths.select(
        F.col("name").alias("node"), "conv_id")


def id_digests(members: DataFrame) -> DataFrame:
    """(node, ends_sha256): digest of the conv_ids of each node, ascending, joined by commas.

    Reads the sorted ids as a stream, so a node may have any number of them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        node, state = None, None
        for batch in batches:
            nodes, ids, done = batch.column(0).to_pylist(), batch.column(1).to_pylist(), []
            edges = [0, *(i for i in range(1, len(nodes)) if nodes[i] != nodes[i - 1]), len(nodes)] if nodes else [0]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                part = ",".join(map(str, ids[a:b])).encode()
                if state is not None and nodes[a] == node:
                    state.update(b"," + part)
                    continue
                if state is not None:
                    done.append((node, state.hexdigest()))
                node, state = nodes[a], hashlib.sha256(part)
            yield pa.RecordBatch.from_pylist([{"node": n, "ends_sha256": d} for n, d in done], schema)
        if state is not None:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": state.hexdigest()}], schema)

    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
    return members.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(
        digest, "node binary, ends_sha256 string")


def trie_report(talks: DataFrame) -> DataFrame:
    """One row for every different beginning of ``talks``, with a digest of the conversations that end there."""
    nodes, members = conversation_trie(talks)
    return nodes.join(id_digests(members), "node", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
