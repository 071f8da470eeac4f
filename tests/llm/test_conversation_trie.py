"""The trie of conversations against a plain count of all their beginnings, on made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from metrotally.llm import conversation_trie

TALKS = "conv_id long, turns array<struct<role string, text string>>"


def plain_report(talks):
    members = defaultdict(list)
    for i, turns in talks:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((i, len(turns)))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        leaves, saved = (sum(below[c][k] for c in children[node]) for k in (0, 1))
        below[node] = (leaves or 1, saved + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0))
    for node, own in members.items():
        ends = ",".join(str(i) for i, n in sorted(own) if n == len(node))
        yield (min(own)[0], len(node), min(members[node[:-1]])[0] if node else None, len(own), len(children[node]),
               *below[node], hashlib.sha256(ends.encode()).hexdigest())


def test_report_equals_a_plain_count(spark):
    draw = random.Random(2)
    talks = [(i, [(draw.choice(["user", "assistant", None]), draw.choice(["", None, "é", "hello"])) for _ in range(draw.randint(0, 9))])
             for i in range(150)]
    chain = [("user", str(k)) for k in range(70)]
    talks += [(1000 + k, chain[:k]) for k in (70, 3, 33, 64, 63, 1, 32)] + [(2000 + k, chain[:40] + chain[k:]) for k in range(5)]
    talks += [(3000 + k, chain[:20]) for k in range(30)] + [(-5, None), (12345, [("user", "x")])]
    rows = spark.createDataFrame([*talks, (None, [("user", "lost")])], TALKS).withColumn("node", F.lit("clash"))
    found = conversation_trie.trie_report(rows.repartition(4)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, plain_report(talks)))


@pytest.mark.parametrize("batches", [1, 5])
def test_batches_build_the_same_trie(spark, batches):
    talks = [(i, [("user", str(i % 3)), *[("assistant", str(i % 7))] * (i % 4)]) for i in range(60)]
    nodes, members = conversation_trie.conversation_trie(spark.createDataFrame(talks, TALKS), batches)
    expected = sorted(row[:-1] for row in plain_report(talks) if row[2] is not None)
    assert sorted(tuple(r)[1:] for r in nodes.select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens").where("depth > 0").collect()) == expected
    assert members.count() == 60


@pytest.mark.parametrize("talks", [[], [(4, []), (3, None)]])
def test_tries_without_turns(spark, talks):
    found = conversation_trie.trie_report(spark.createDataFrame(talks, TALKS)).collect()
    assert [tuple(r) for r in found] == list(plain_report(talks))


def test_fattest_number_has_the_most_trailing_zeros(spark):
    pairs = spark.range(40).crossJoin(spark.range(40).toDF("high")).where("id < high").select(F.col("id").cast("int"), F.col("high").cast("int"))
    for low, high, found in pairs.select("*", conversation_trie.fattest(F.col("id"), F.col("high"))).collect():
        assert found == max(range(low + 1, high + 1), key=lambda n: n & -n)
