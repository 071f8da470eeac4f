"""Repeated passages against a plain search, on made-up texts."""

from __future__ import annotations

import random

import pytest

from metrotally.llm import passage_copies


def plain_rest(docs, least):
    first = {}
    words = [(text or "").translate({ord(c): " " for c in "\t\n\x0b\x0c\r"}).split(" ") for _, text in docs]
    words = [[w for w in ws if w] for ws in words]
    ids = [passage_copies.NO_ID if i is None else i for i, _ in docs]
    for doc, ws in zip(ids, words, strict=True):
        for at in range(len(ws) - least + 1):
            window = tuple(ws[at:at + least])
            first[window] = min(first.get(window, doc), doc)
    for doc, ws in zip(ids, words, strict=True):
        gone = {at + k for at in range(len(ws) - least + 1) if first[tuple(ws[at:at + least])] < doc for k in range(least)}
        yield len(ws), len(gone), " ".join(w for i, w in enumerate(ws) if i not in gone)


@pytest.mark.parametrize(("least", "most_words"), [(50, 1 << 19), (50, 300), (50, 0), (5, 1000), (1, 1 << 19), (8, 40)])
def test_what_is_left_equals_a_plain_search(spark, least, most_words):
    draw = random.Random(least)
    prose = lambda n, words="abcdefgh": ["".join(draw.choices(words, k=3)) for _ in range(n)]
    passages = [prose(n) for n in (49, 50, 51, 90, 200)] + [["ha"] * 130, ["ha", "ho"] * 40]
    docs = [(9, None), (8, ""), (7, " \n\t"), (6, "one"), (5, "É é\x0b" * 60), (4, "É é\x0c" * 70), (3, "É E " * 70)]
    for i in range(10, 60):
        parts = [prose(draw.randint(0, 40)), draw.choice(passages), prose(draw.randint(0, 9)), draw.choice(passages)[draw.randint(0, 9):]]
        docs.append((draw.choice([i, i, i, None, 11]), draw.choice(" \n").join(w for p in parts for w in p)))
    docs += docs[20:24] + [(100 + k, docs[k][1]) for k in range(30, 34)]
    expected = [(i, "clash", "x", text, *rest[:2]) for (i, _), rest in zip(docs, plain_rest(docs, least), strict=True) for text in rest[2:]]
    rows = [(i, "clash", "x", 5, text) for i, text in docs]
    table = spark.createDataFrame(rows, "doc_id long, version string, `row.doc` string, n_words int, text string").repartition(5)
    found = passage_copies.drop_repeated_passages(table, least, most_words)
    assert found.columns == ["doc_id", "version", "row.doc", "text", "n_words", "n_removed"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, [(i, v, x, t, n, gone) for i, v, x, t, n, gone in expected]))


def test_no_documents_have_no_passages(spark):
    assert passage_copies.drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
