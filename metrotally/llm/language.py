"""Language identification by naive Bayes over hashed character n-grams.

Training sums how often each language uses each of ``BUCKETS`` n-gram hashes,
over all labelled documents; the matrix of log-probabilities (languages x
buckets) is the whole model and goes to every task.  It has at most 2**25
entries: 65,536 buckets for up to 512 languages, fewer for more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metrotally.llm.tables import broadcast_ids, read_table, stored

MOST_BITS = 16
MATRIX_BITS = 25
CHUNK_BYTES = 1 << 19
WORD_CHARS = 6  # about so many neighbouring characters are common or rare together
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


@dataclass(frozen=True)
class LanguageModel:
    """``weights[i]`` has the log-probability of each n-gram bucket in ``languages[i]``."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray
    bits: int

    def variance(self) -> dict[str, float]:
        """How much the log-probability varies among the n-grams of each language."""
        found = {}
        for language, row in zip(self.languages, self.weights, strict=True):
            weights = row.astype(np.float64)
            found[language] = float(np.average(weights**2, weights=np.exp(weights)) - np.average(weights, weights=np.exp(weights)) ** 2)
        return found


def small_batches(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """``batches`` in slices whose texts, in column ``text``, have about ``CHUNK_BYTES``; texts stay whole."""
    for batch in batches:
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, first = np.cumsum(sizes, dtype=np.int64), 0
        while first < len(batch):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + CHUNK_BYTES, side="right")))
            yield batch.slice(first, last - first)
            first = last


def ngram_buckets(texts: list[str], bits: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Buckets of all 1-, 2- and 3-grams by first character, and each text's [start, end) among them.

    Two spaces after each text keep its n-grams free of the next text.
    """
    lowered = [t.lower() for t in texts]
    code = np.frombuffer(("  ".join(lowered) + "   ").encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    sizes = np.array([len(t) for t in lowered])
    ends = np.cumsum(sizes + 2) - 2
    grams, rolled = [], np.zeros(len(code) - 2, dtype=np.uint64)
    for k in range(3):
        rolled = rolled + (code[k:len(code) - 2 + k] + np.uint64(1)) * FACTORS[k]
        grams.append((((rolled ^ (rolled >> np.uint64(29))) * FACTORS[1]) >> np.uint64(64 - bits)).astype(np.uint16))
    return grams, np.column_stack([ends - sizes, ends])


def train(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Fit on all rows of ``labelled`` (lang, text) that have both; without any, the model knows no language."""
    rows = labelled.select("lang", "text").where("lang is not null and text is not null")
    languages = sorted(r.lang for r in rows.select("lang").distinct().collect())  # a row a language
    bits = min(MOST_BITS, MATRIX_BITS - max(len(languages) - 1, 0).bit_length())
    buckets = 1 << bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in small_batches(batches, 1):
            by_language: dict[str, list[str]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                by_language.setdefault(lang, []).append(text)
            for lang, texts in by_language.items():
                total = totals.setdefault(lang, np.zeros(buckets + 1, dtype=np.int64))
                total[buckets] += len(texts)
                for grams in ngram_buckets(texts, bits)[0]:
                    total[:buckets] += np.bincount(grams, minlength=buckets)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])], ["lang", "bucket", "n"])

    counted = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toArrow()  # no more rows than the matrix has entries
    table = np.zeros((len(languages), buckets + 1))
    row = np.searchsorted(np.array(languages, dtype=object), counted["lang"].to_numpy(zero_copy_only=False))
    table[row, counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    grams = table[:, :buckets] + smoothing
    weights = np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel(languages, np.log(table[:, buckets] / max(table[:, buckets].sum(), 1)), weights, bits)


def scored(model: LanguageModel, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The most probable language of each text, its probability and the text's fit; ``und`` and 0 without letters.

    The fit is the mean log-probability of the text's n-grams in that language.
    """
    if not model.languages:
        return ["und"] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
    grams, rows = ngram_buckets(texts, model.bits)
    totals = np.empty((len(texts), len(model.languages)))
    for k, weights in enumerate(model.weights):
        by_place = weights[grams[0]] + weights[grams[1]] + weights[grams[2]]
        totals[:, k] = model.prior[k] + np.add.reduceat(by_place, rows.ravel(), dtype=np.float64)[::2]
    best = totals.argmax(axis=1)
    score = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
    known = np.array([any(map(str.isalpha, t)) for t in texts])
    fit = (totals.max(axis=1) - model.prior[best]) / np.maximum(3 * (rows[:, 1] - rows[:, 0]), 1)
    languages = [model.languages[b] if ok else "und" for b, ok in zip(best, known, strict=True)]
    return languages, np.where(known, score, 0.0), np.where(known, fit, 0.0)


def identify(docs: DataFrame, model: LanguageModel, with_text: bool = True) -> DataFrame:
    """Add lang_pred, score and lang_fit to every row of ``docs``, from its whole text alone.

    The score compares the known languages with each other; lang_fit, the mean
    log-probability of an n-gram, tells how well the best one explains the
    text.  A null text or one without letters gets ``und`` with 0 for both, and
    so does every text if the model knows no language.
    Columns of these names are replaced.  Without ``with_text``, the text stays out of the result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "score", "lang_fit")
    place = kept.columns.index("text")
    passed = [k for k, c in enumerate(kept.columns) if with_text or c != "text"]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, place):
            languages, score, fit = scored(shared.value, [t or "" for t in batch.column(place).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in passed), pa.array(languages, pa.string()), pa.array(score), pa.array(fit)],
                [*(batch.schema.names[k] for k in passed), "lang_pred", "score", "lang_fit"])

    schema = kept.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0), "lang_fit": F.lit(0.0)}).schema
    return kept.mapInArrow(predict, StructType([f for f in schema if with_text or f.name != "text"]))


def in_known_language(docs: DataFrame, model: LanguageModel, deviations: float = 10) -> DataFrame:
    """The rows of ``docs`` (lang, text) that one language of ``model`` explains best, and about as well as its other texts.

    A text is out if its fit lies ``deviations`` standard deviations below the
    mean of all documents labelled with the predicted language; at most one in
    a hundred can lie ten away, however they are distributed.  Short texts, and
    languages with few labelled documents, vary more and get more room, but no
    text may be nearer to n-grams that the language never has than to that mean.
    """
    hashes = [F.xxhash64("text"), F.xxhash64(F.lit(1), "text")]
    read = stored(identify(docs.select(
        "text", "lang", hashes[0].alias("h1"), hashes[1].alias("h2"), F.char_length("text").alias("n_chars")), model, with_text=False), "languages")
    usual = read.where("lang = lang_pred").groupBy("lang").agg(
        F.avg("lang_fit").alias("mean"), F.var_pop("lang_fit").alias("between"), F.count("*").alias("n")).collect()  # a row a language
    within, unseen = model.variance(), dict(zip(model.languages, model.weights.min(axis=1).tolist(), strict=True))
    limits = docs.sparkSession.createDataFrame(
        [(r.lang, r.mean, r.between + within[r.lang] / r.n, within[r.lang], (r.mean + unseen[r.lang]) / 2) for r in usual],
        "lang_pred string, mean double, between double, within double, halfway double")
    words = F.greatest(F.col("n_chars") / WORD_CHARS, F.lit(1))
    lowest = F.greatest("halfway", F.col("mean") - deviations * F.sqrt(F.col("between") + F.col("within") / words))
    fits = F.expr("lang_pred != 'und' and score >= 0.5") & F.coalesce(F.col("lang_fit") >= lowest, F.lit(True))
    # The verdict follows from the text alone, so the few texts that are out tell which rows go.
    out = stored(read.join(F.broadcast(limits), "lang_pred", "left").where(~fits).select("h1", "h2").distinct(), "unknown-texts")
    text = docs["text"]
    return docs.join(broadcast_ids(out), (F.xxhash64(text) == out["h1"]) & (F.xxhash64(F.lit(1), text) == out["h2"]), "left_anti")


def held_out(doc_id: F.Column) -> F.Column:
    """A fixed quarter of the documents, left out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every document's language with a model learnt from three quarters of them."""
    docs = read_table(spark, source_dir, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
