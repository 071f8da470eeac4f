"""Credentials in texts, found by regular expressions behind a trigram index.

Most texts hold no secret, and most rules need some literal text.  For every
rule, a Boolean query over three-byte sequences is derived from its pattern.
Each run of documents gets an inverted index of the sequences that the rules
ask for; the posting lists are intersected and joined as the query says, and
only the documents left are searched with the pattern.  A rule without
mandatory sequences searches all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrotally.llm.shingles import text_chunks
from metrotally.llm.tables import read_table

MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


ASSIGNED = Rule(
    "assign",
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    least=12, group=2, any_case=True)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]+", least=18)
HEX_STRING = Rule("hex", r"[0-9a-f]+", least=16)
RULES = [
    ASSIGNED,
    ACCESS_KEY,
    HEX_STRING,
    Rule("repository", r"gh[pousr]_[A-Za-z0-9]+", least=40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", least=15),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
]


def exact_strings(items) -> set[str] | None:
    """All strings that a sequence of pattern items can match, if they are few."""
    found = {""}
    for kind, value in items:
        if kind is op.LITERAL:
            options = {chr(value)}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            options = {chr(v) for _, v in value}
        elif kind is op.SUBPATTERN:
            options = exact_strings(value[-1])
        elif kind is op.BRANCH:
            branches = [exact_strings(b) for b in value[1]]
            options = None if None in branches else set().union(*branches)
        elif kind is op.MAX_REPEAT and value[1] == 1:
            once = exact_strings(value[2])
            options = once and (once | {""} if value[0] == 0 else once)
        else:
            options = None
        if options is None or len(found) * len(options) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in options}
    return found


def trigram_query(rule: Rule) -> list[list[frozenset[int]]]:
    """What a text must hold: for every entry, all trigrams of at least one of its sets.

    The pattern is cut into stretches with few possible strings.  Every match
    holds one string of each stretch, and so that string's trigrams.
    """
    query, run = [], []
    for item in [*_parser.parse(rule.pattern), None]:
        if item is not None and exact_strings([*run, item]) is not None:
            run.append(item)
            continue
        options = [s.lower().encode() for s in exact_strings(run)]
        if all(len(s) >= 3 for s in options):
            query.append([frozenset(int.from_bytes(s[i:i + 3]) for i in range(len(s) - 2)) for s in options])
        run = [item] if item is not None and exact_strings([item]) is not None else []
    return query


def postings(raw: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> dict[int, np.ndarray]:
    """For each wanted trigram, the rows of a chunk that hold it (A-Z as a-z)."""
    low = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.int32)
    grams = (low[:-2] << 16) | (low[1:-1] << 8) | low[2:]
    at = np.flatnonzero(np.isin(grams, wanted, kind="table")) if len(grams) else np.empty(0, dtype=np.int64)
    rows = np.searchsorted(offsets, at, side="right") - 1
    return {int(g): np.unique(rows[grams[at] == g]) for g in wanted}


def candidates(query: list[list[frozenset[int]]], index: dict[int, np.ndarray], n: int) -> np.ndarray:
    rows = np.arange(n)
    for options in query:
        either = [np.empty(0, dtype=np.int64)]
        for needed in options:
            hits = rows
            for gram in needed:
                hits = np.intersect1d(hits, index[gram], assume_unique=True)
            either.append(hits)
        rows = np.unique(np.concatenate(either))
    return rows


SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """(doc_id, spans) for every row: where the whole text holds secrets.

    Positions count code points, ends are exclusive.  Matches of one rule do
    not overlap; spans are sorted by start, then by the order of ``rules``.
    Null and empty texts have no spans.
    """
    queries = [trigram_query(rule) for rule in rules]
    wanted = np.array(sorted({g for query in queries for options in query for grams in options for g in grams}), dtype=np.int32)
    kinds = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [rule.compiled() for rule in rules]
        for batch in batches:
            texts = batch.column(1)
            for first, raw, offsets in text_chunks(texts):
                n = len(offsets) - 1
                part = texts.slice(first, n).to_pylist()
                index = postings(raw, offsets, wanted)
                found: list[list[tuple[int, int, int]]] = [[] for _ in part]
                for k, (rule, pattern, query) in enumerate(zip(rules, patterns, queries, strict=True)):
                    for row in candidates(query, index, n):
                        found[row] += [
                            (m.start(), k, m.end()) for m in pattern.finditer(part[row] or "")
                            if len(m[rule.group]) >= rule.least]
                spans = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(row)] for row in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), pa.array(spans, pa.list_(kinds))], ["doc_id", "spans"])

    schema = docs.select("doc_id", F.lit(None).cast(SPANS).alias("spans")).schema
    return docs.select("doc_id", "text").mapInArrow(search, schema)


def listed(spans: F.Column) -> F.Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest to compare scans by."""
    found = find_secrets(read_table(spark, source_dir, "documents"))
    base = [ASSIGNED.kind, ACCESS_KEY.kind, HEX_STRING.kind]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in base),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
