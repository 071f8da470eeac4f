"""Mix documents of overlapping sources to target weights.

Documents that belong to the same set of sources are interchangeable, so
tokens are routed between these patterns and the sources' quotas, not between
documents.  Using a pattern's tokens again costs more each time; the cheapest
flow repeats as little as the quotas allow.  Only totals per pattern reach the
Spark driver.  The flow then becomes stretches on a line, along which a seeded
order lays out each pattern's documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from metrotally.llm.tables import WORD, read_table, stored

MOST_PATTERNS = 100_000
CELLS = 4096


def shared_targets(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Split ``total`` by weight; nobody gets more than ``most`` times its size, others share the rest."""
    targets, open_, left = {}, set(sizes), total
    while open_:
        weight = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] >= most * sizes[s] * weight}
        if not full:
            return targets | {s: left * weights[s] / weight for s in open_}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return targets


def cheapest_flow(patterns: dict[tuple, int], quotas: dict, passes: int) -> dict[tuple, float]:
    """{(pattern, pass, source): tokens} filling the quotas at the least cost.

    Pass k over a pattern's tokens costs k**2 a token.  Quotas are filled one
    shortest path at a time; a path may move tokens that an earlier one placed.
    """
    room = {(p, k): float(size) for p, size in patterns.items() for k in range(passes) if size}
    members: dict = {}
    for p, k in room:
        for s in p:
            members.setdefault(s, []).append((p, k))
    flow: dict[tuple, float] = {}
    for source in sorted(quotas, key=lambda s: (s is None, s)):
        need = quotas[source]
        while need > 1e-6:
            # From the source to a free pass; a full pass leads on to the sources that it feeds.
            best, queue, tie = {source: (0, None)}, [(0, 0, source)], 0
            end = None
            while queue:
                cost, _, at = heapq.heappop(queue)
                if cost > best[at][0]:
                    continue
                if isinstance(at, tuple) and room[at] > 1e-6:
                    end = at
                    break
                if isinstance(at, tuple):
                    steps = [(s, 0) for s in at[0] if flow.get((*at, s), 0) > 1e-6]
                else:
                    steps = [(slot, (slot[1] + 1) ** 2 if room[slot] > 1e-6 else 0) for slot in members.get(at, [])]
                for to, more in steps:
                    if to not in best or cost + more < best[to][0]:
                        tie += 1
                        best[to] = (cost + more, at)
                        heapq.heappush(queue, (cost + more, tie, to))
            if end is None:
                break
            path = [end]
            while best[path[-1]][1] is not None or path[-1] != source:
                path.append(best[path[-1]][1])
            moved = [(a, b) for a, b in zip(path[1:-1], path[2:], strict=True)]
            amount = min([need, room[end], *(flow[(*b, a)] for a, b in moved if isinstance(b, tuple))])
            room[end] -= amount
            for slot, user in zip(path[::2], path[1::2], strict=True):
                flow[(*slot, user)] = flow.get((*slot, user), 0) + amount
            for user, slot in zip(path[1:-1:2], path[2::2], strict=True):
                flow[(*slot, user)] -= amount
            need -= amount
    return {k: v for k, v in flow.items() if v > 1e-6}


def mix(docs: DataFrame, targets: Callable[[dict], dict], passes: int = 2, seed: int = 0) -> DataFrame:
    """Choose how often each document is used, and for which source.

    ``docs`` has doc_id, size (tokens) and sources (an array; equal sets in
    any order are one pattern).  ``targets`` turns the sources' sizes into
    their quotas.  Adds ``used_for``: one source for every use, at most
    ``passes``.  Documents of size 0 are never used.  The result depends on
    ids, sizes and ``seed`` alone; rows with equal ids and sizes may swap.

    A document that holds over 1/200 of its pattern's tokens could miss a
    quota by much if it lay where a stretch ends.  Such documents are drawn
    beforehand and lie at the start of the line, largest first, or at its end,
    largest last.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "size", "sources")]
    drawn = docs.select("doc_id", "size", "sources", F.struct(F.lit(0), *(F.col(f"`{c}`") for c in others)).alias("others")).withColumn("pattern", F.array_sort(F.array_distinct("sources"))).withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id"))
    totals = drawn.groupBy("pattern").agg(F.sum("size")).limit(MOST_PATTERNS + 1).collect()
    if len(totals) > MOST_PATTERNS:
        raise ValueError(f"more than {MOST_PATTERNS} different sets of sources")
    patterns = {tuple(p or ()): n or 0 for p, n in totals}
    sizes: dict = {}
    for pattern, n in patterns.items():
        for source in pattern:
            sizes[source] = sizes.get(source, 0) + n
    flow = cheapest_flow(patterns, targets(sizes), passes)

    stretches: dict[tuple, list] = {pattern: [] for pattern in patterns}
    ends: dict[tuple, float] = {}
    for pattern, k, source in sorted(flow, key=repr):
        begin = ends.get((pattern, k), 0.0)
        ends[pattern, k] = begin + flow[pattern, k, source]
        stretches[pattern].append((begin, ends[pattern, k], source))
    part = dict.fromkeys(patterns, 0.0)
    for (pattern, _), end in ends.items():
        if end < patterns[pattern] - 1e-6:
            part[pattern] = max(part[pattern], end / patterns[pattern])
    kind = docs.schema["sources"].dataType.elementType.simpleString()
    plan = docs.sparkSession.createDataFrame(
        [(list(p), n, part[p], stretches[p]) for p, n in patterns.items()],
        f"pattern array<{kind}>, tokens long, part double, stretches array<struct<begin:double,end:double,source:{kind}>>")

    large = F.col("size") * 200 > F.col("tokens")
    lucky = F.pmod(F.shiftright("draw", 20), F.lit(1 << 20)) < F.col("part") * (1 << 20)
    rank = F.floor(F.col("size") * (CELLS - 1) / F.col("tokens"))
    place = F.when(~large, CELLS + F.pmod("draw", F.lit(CELLS))).when(lucky, CELLS - rank).otherwise(2 * CELLS + rank)
    placed = drawn.withColumn("pattern", F.coalesce("pattern", F.array().cast(f"array<{kind}>"))).join(
        F.broadcast(plan), "pattern").withColumn("cell", place)  # at most MOST_PATTERNS rows
    before = Window.partitionBy("pattern").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("pattern", "cell").agg(F.sum("size").alias("inside")).select(
        "pattern", "cell", F.coalesce(F.sum("inside").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("pattern", "cell").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("start") + F.col("upto") - F.col("size") / 2
    uses = F.filter("stretches", lambda s: (s["begin"] <= middle) & (middle < s["end"]) & (F.col("size") > 0))
    laid = placed.withColumn("upto", F.sum("size").over(within)).join(starts, ["pattern", "cell"])
    return laid.withColumn("used_for", F.transform(uses, lambda s: s["source"])).select(
        *(F.col("others").getField(c).alias(c) if c in others else F.col(c) for c in docs.columns if c != "used_for"), "used_for")


def rotating_targets(sizes: dict, weights: tuple = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> dict:
    """Quotas for sources by name (null last), whose weights repeat; together ``share`` times all tokens."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    by_source = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    return shared_targets(sizes, by_source, share * sum(sizes.values()), most)


def sized(docs: DataFrame) -> DataFrame:
    """Add size, the words of the whole text (null: 0), and sources, the one source of each document."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")).withColumn(
        "sources", F.array("source"))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words taken from every document for a mix of all sources at weights 5, 2 and 1."""
    docs = stored(sized(read_table(spark, source_dir, "documents")).select("doc_id", "source", "size", "sources"), "sizes")
    sizes = {r.source: r.size for r in docs.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    quotas = rotating_targets(sizes)
    by_source = spark.createDataFrame(
        [(s, sizes[s], float(quotas[s])) for s in sizes], "of string, source_size long, target double")
    return mix(docs, lambda _: quotas).join(F.broadcast(by_source), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("used_for")).alias("taken"))
