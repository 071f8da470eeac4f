"""Runs of repeated words against a plain search, on made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from metrotally.llm import periodic_runs


def plain_lyndon_lengths(words):
    n = len(words)
    return [max(k for k in range(1, n - i + 1) if all(words[i:i + k] < words[j:i + k] for j in range(i + 1, i + k))) for i in range(n)]


def plain_runs(words, shortest):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(shortest, 2 * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3])
def test_lyndon_lengths_equal_a_plain_search(letters):
    draw = random.Random(letters)
    for n in range(14):
        for _ in range(20):
            words = np.unique([draw.randrange(letters) for _ in range(n)], return_inverse=True)[1].astype(np.int64)
            assert periodic_runs.lyndon_lengths(words).tolist() == plain_lyndon_lengths(words.tolist())


@pytest.mark.parametrize("shortest", [2, 12])
def test_runs_equal_a_plain_search(spark, shortest):
    draw = random.Random(4)
    texts = [None, "", " \n\t", "one", "ha " * 3000, "Ha ha " * 6, "é e  é e\n" * 7]
    for letters in (1, 2, 3, 9):
        for _ in range(12):
            part = draw.choices("abcdefghi"[:letters], k=draw.randint(1, 30))
            texts.append(" ".join(draw.choices("ab", k=9) + part * draw.randint(1, 6) + part[:draw.randint(0, len(part))]))
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(None, "b a " * 9, None), (0, "b a " * 9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs.periodic_runs(docs.repartition(3), shortest)
    digests = {(r.doc_id, r.collapsed_sha256): r for r in periodic_runs.run_digests(found).collect()}
    result = found.collect()
    assert sorted(str(r.doc_id) for r in result) == sorted(str(i) for i, *_ in rows)
    for r in result:
        text = "b a " * 9 if r.doc_id is None or (r.doc_id == 0 and r.n_words) else texts[r.doc_id]
        words = [w for w in (text or "").translate({ord(c): " " for c in "\t\n\x0b\x0c\r"}).split(" ") if w]
        expected = plain_runs(words, shortest)
        assert [tuple(run) for run in r.runs] == expected
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in expected)]
        assert (r.n_words, r.collapsed) == (len(words), " ".join(kept))
        digest = digests[r.doc_id, hashlib.sha256(r.collapsed.encode()).hexdigest()]
        longest = min(expected, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
        assert (digest.n_runs, digest.start, digest.length, digest.period) == (len(expected), *longest)
        assert digest.exponent_milli == (expected and 1000 * longest[1] // longest[2] or None)
        assert digest.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in expected).encode()).hexdigest()


def test_no_documents_have_no_runs(spark):
    assert periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
