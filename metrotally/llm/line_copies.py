"""Drop lines that earlier documents have, batch by batch.

The hashes of all lines seen so far lie in sorted runs.  Every batch of
documents is merged against the runs: lines that no run holds are new and
become a run of their own.  When a level has ``FANOUT`` runs, the next batch
first merges them into one run of the next level, so the number of runs grows with the logarithm
of the number of batches.  Runs are never changed, only replaced: a batch that
fails can be added again, and the list of runs is all there is to keep.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrotally.llm.tables import SPACES, ascii_lower, read_table
from metrotally.workspace import job_folder

FANOUT = 4
KEY = ["h1", "h2"]


@dataclass(frozen=True)
class Run:
    """Line hashes with the first document that holds each, at ``path``, in buckets sorted by hash."""

    level: int
    path: str
    buckets: int


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without white space at its ends, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(SPACES)))


def write_run(hashes: DataFrame, level: int) -> Run:
    """Store hashes in as many buckets as shuffles have partitions, so that later batches merge with them where they lie."""
    spark = hashes.sparkSession
    run = Run(level, job_folder(spark, f"line-run-{level}"), int(spark.conf.get("spark.sql.shuffle.partitions")))
    hashes.select(*KEY, "doc").write.bucketBy(run.buckets, *KEY).sortBy(*KEY).option("path", run.path).saveAsTable(table_name(run))
    return run


def table_name(run: Run) -> str:
    return f"line_run_{run.path.rsplit('-', 1)[1]}"


def read_run(spark: SparkSession, run: Run) -> DataFrame:
    """The rows of a run.  Spark knows its buckets from the catalog, where another session enters it anew."""
    keys = ", ".join(KEY)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name(run)} (h1 BIGINT, h2 BIGINT, doc BIGINT) USING parquet "
        f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {run.buckets} BUCKETS LOCATION '{run.path}'")
    return spark.table(table_name(run))


def compacted(spark: SparkSession, runs: list[Run]) -> list[Run]:
    """Merge every level that has ``FANOUT`` runs into one run of the next level."""
    for level in range(len(runs) + 1):
        full = [run for run in runs if run.level == level]
        if len(full) >= FANOUT:
            together = reduce(DataFrame.unionAll, (read_run(spark, run) for run in full))
            merged = write_run(together.repartition(full[0].buckets, *KEY), level + 1)
            runs = [run for run in runs if run.level != level] + [merged]
    return runs


def unseen(hashes: DataFrame, runs: list[Run]) -> DataFrame:
    """Rows of ``hashes`` that no run holds.  Only ``hashes`` is shuffled, and once for all runs."""
    for run in runs:
        hashes = hashes.join(read_run(hashes.sparkSession, run).hint("merge"), KEY, "left_anti")
    return hashes


def drop_seen_lines(docs: DataFrame, runs: list[Run], least: int = 10) -> tuple[DataFrame, list[Run]]:
    """Drop the lines of ``docs`` that ``runs`` or a smaller doc_id of ``docs`` hold.

    Only lines whose key has ``least`` characters or more count.  Returns the
    documents with their other lines as text, n_lines and n_dropped, and the
    runs for the next batch.  A document keeps all copies of a line that it
    holds first.  Rows of one doc_id count as one document; rows without
    doc_id come last and count as one document too.  A null text is one empty
    line.
    """
    numbered = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"),
        F.xxhash64("text").alias("version"), F.posexplode(F.transform(text_lines(F.col("text")), line_key)).alias("at", "key"))
    lines = numbered.select(
        "doc", "version", "at", (F.char_length("key") >= least).alias("counts"),
        F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))

    runs = compacted(docs.sparkSession, runs)
    run = write_run(unseen(lines.where("counts").groupBy(*KEY).agg(F.min("doc").alias("doc")), runs), 0)

    # The document is part of the key, so that the copies of a frequent line spread over many tasks.
    first = docs.sparkSession.read.schema("h1 long, h2 long, doc long").parquet(run.path).withColumn("first", F.lit(True))
    marked = lines.join(first, [*KEY, "doc"], "left").withColumn("keep", ~F.col("counts") | F.col("first").isNotNull())
    flags = marked.groupBy("doc", "version").agg(
        F.transform(F.array_sort(F.collect_set(F.struct("at", "keep"))), lambda x: x["keep"]).alias("keep"),
        F.bool_and("keep").alias("whole")).where("not whole")
    text = text_lines(F.col("text"))
    left = F.when(F.col("keep").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(F.filter(text, lambda line, at: F.element_at("keep", at + 1)), "\n"))
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    kept = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in others)).alias("others"), "text", F.xxhash64("text").alias("version"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc")).join(flags, ["doc", "version"], "left")
    dropped = F.coalesce(F.size(F.filter("keep", lambda k: ~k)), F.lit(0))
    result = kept.select(
        "others", left.alias("text"), F.size(text).cast("long").alias("n_lines"), dropped.cast("long").alias("n_dropped")).select(
        *(F.col("others").getField(c).alias(c) for c in others), "text", "n_lines", "n_dropped")
    return result, [*runs, run]


def drop_repeated_lines(docs: DataFrame, batches: int = 4, least: int = 10) -> DataFrame:
    """Drop repeated lines from a whole table, in ``batches`` ranges of doc_id from small to large."""
    edges = docs.select(F.percentile_approx("doc_id", [k / batches for k in range(1, batches)])).first()[0] or []
    edges = [None, *sorted(set(edges)), None]
    runs: list[Run] = []
    parts = []
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        inside = F.lit(True) if low is None else F.col("doc_id") > low
        inside = F.coalesce(inside, F.lit(high is None)) if high is None else inside & (F.col("doc_id") <= high)
        part, runs = drop_seen_lines(docs.where(inside), runs, least)
        parts.append(part)
    kept = parts[0]
    for part in parts[1:]:
        kept = kept.unionByName(part)
    return kept


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once each line stays only where it came first."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
