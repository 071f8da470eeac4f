"""Stages of the corpus pipeline on made-up documents without ids or with repeated ones."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(seed: int, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))


def test_one_row_stays_of_repeated_rows_and_of_rows_without_id(spark):
    rows = [(7, prose(1)), (7, prose(1)), (None, prose(1)), (None, prose(2)), (None, prose(2)), (5, prose(3)), (None, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[0], rows[3], rows[5], rows[6], rows[7]]))


def test_benchmark_passages_go_from_rows_without_id(spark, scratch):
    spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, prose(1)), (None, prose(2)), (3, prose(1)), (3, prose(4))]
    kept = corpus_pipeline.no_benchmark_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    assert {tuple(r) for r in kept.collect()} == {rows[1], rows[3]}


DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, folder, rows):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, prose(500, 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_all_stages_in_a_row(spark, scratch):
    rows = [(i, prose(i), "a", "ab"[i % 2]) for i in range(60)]
    other = [(i, prose(i).translate(str.maketrans("abcdefgh", "αβγδεζηθ")), None, "a") for i in (70, 71)]
    copies = [(80, prose(3) + " end", "a", "a"), (81, "one more line\n" + prose(4), None, "b")]
    leak = [(90, prose(600) + " " + prose(500, 30), "a", "a")]
    odd = [(None, None, None, None), (91, "", "a", None), (92, "12 !?", None, "a")]
    write_corpus(spark, scratch, [(i, t, lang, s, len(t or "")) for i, t, lang, s in rows + other + copies + leak + odd])
    mixed = corpus_pipeline.run(spark, scratch)
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "uses"]
    found = {r.doc_id: r for r in mixed.collect()}
    assert set(found) <= {*range(60), 81} and len(found) >= 55
    assert all(r.text == prose(i) for i, r in found.items() if i < 60)
    assert 81 not in found or found[81].text == "one more line"


def test_an_empty_corpus_gives_an_empty_mix(spark, scratch):
    write_corpus(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
