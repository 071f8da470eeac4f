"""Limits of small groups, on made-up texts."""

from __future__ import annotations

import math
import random

import numpy as np

from metrotally.llm import quality


def texts(lang: str, n: int, shortest: int, longest: int) -> list[tuple[str, str, str]]:
    draw = random.Random(n)
    return [(lang, "web", " ".join("".join(draw.choices("abcdefgh", k=size)) for _ in range(30)))
            for size in (shortest + i * (longest - shortest) // n for i in range(n))]


def test_small_groups_keep_their_own_word_lengths(spark):
    rows = texts("usual", 250, 4, 6) + texts("unspaced", 20, 20, 60)
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, source string, text string")
    assert quality.judge(quality.measure(docs)).where("not kept").count() == 0


def test_limits_change_little_with_one_more_document(spark):
    rows = texts("usual", 400, 4, 6) + texts("other", 200, 10, 30)
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, source string, text string")
    measured = quality.measure(docs)
    fewer, all_of_them = (quality.group_limits(d).where("lang = 'other'").first() for d in (measured.where("doc_id != 500"), measured))
    # A quartile can move by one letter, and the limit by that and three times the change of their distance.
    assert abs(fewer.high_word_length - all_of_them.high_word_length) <= 7


def test_quartiles_enclose_the_true_ones_and_merge(spark):
    rng = np.random.default_rng(3)
    rows = [
        (lang, source, 10, int(chars), int(rng.integers(0, 3)), 0, 0)
        for lang, source, size in (("a", "x", 400), ("a", None, 90), (None, "x", 1))
        for chars in rng.lognormal(4, 1, size)]
    measured = spark.createDataFrame(rows, "lang string, source string, " + ", ".join(f"{c} long" for c in quality.COUNTS))
    counted = quality.sketches(measured)
    for keys in (("lang", "source"), ("lang",), ()):
        for found in quality.quartiles(counted, *keys).collect():
            lengths = sorted(r[3] / r[2] for r in rows if all(found[k] == r[("lang", "source").index(k)] for k in keys))
            low, high = (lengths[math.ceil(len(lengths) * q) - 1] for q in (0.25, 0.75))
            assert found["size"] == len(lengths)
            assert low * 0.98 <= found.low_word_length <= low and high <= found.high_word_length <= high * 1.02
            assert found.low_repeats == found.high_repeats == 0


def test_equal_documents_stay_and_limits_repeat(spark):
    rows = [("zh", "s", 10, 2_345, 0, 0, 0)] * 300 + [("zh", "s", 10, 90_000, 0, 0, 0)]
    measured = spark.createDataFrame(rows, "lang string, source string, " + ", ".join(f"{c} long" for c in quality.COUNTS))
    kept = quality.judge(measured).groupBy("word_chars", "kept").count().collect()
    assert sorted(map(tuple, kept)) == [(2_345, True, 300), (90_000, False, 1)]
    first, again = (sorted(map(tuple, quality.group_limits(measured.repartition(n)).collect())) for n in (1, 7))
    assert first == again
