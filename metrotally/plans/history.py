"""Every state of the coordinate table, with the time from and until which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrotally.operators.indexing import dense_index
from metrotally.plans.tables import VersionedTable
from metrotally.plans.uploads import PREVIEW_ORDER, ingest_requests, parsed_uploads, request_status, typed_coordinates
from metrotally.sources.tables import read_table
from metrotally.workspace import broadcast_if_small, job_folder, materialize

HISTORY_TABLE = "coordinate_history"


def row_history(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """One row for every coordinate row and unbroken run of requests that load it.

    ``requests`` (request_id, requested_at) are the successful ones; each
    replaces the table by its ``rows``, even by none.  valid_to is when the
    first request after the run came, null if there is none.  Rows that a
    request repeats count once; nulls equal each other.
    """
    turns = materialize(dense_index(requests.select("request_id", "requested_at"), ["requested_at", "request_id"], "turn"))
    loaded = rows.join(broadcast_if_small(turns), "request_id").select(*PREVIEW_ORDER, "turn").distinct()
    # Within a run, turns and their numbers among the row's own grow alike.
    run = F.col("turn") - F.row_number().over(Window.partitionBy(*PREVIEW_ORDER).orderBy("turn"))
    runs = loaded.withColumn("run", run).groupBy(*PREVIEW_ORDER, "run").agg(
        F.min("turn").alias("first"), (F.max("turn") + 1).alias("next"))
    begin = turns.select(F.col("turn").alias("first"), F.col("request_id").alias("from_request"), F.col("requested_at").alias("valid_from"))
    end = turns.select(F.col("turn").alias("next"), F.col("requested_at").alias("valid_to"))
    return runs.join(broadcast_if_small(begin), "first").join(broadcast_if_small(end), "next", "left").select(
        *PREVIEW_ORDER, "from_request", "valid_from", "valid_to")


def coordinate_history(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """The history over all upload requests, kept as a table, so that the map of any past day can be drawn again."""
    manifest, lines = read_table(spark, source_dir, "upload_manifest"), parsed_uploads(read_table(spark, source_dir, "upload_lines"))
    status = materialize(request_status(manifest, lines))
    rows = typed_coordinates(ingest_requests(manifest, lines, status))
    table = VersionedTable(folder or job_folder(spark, HISTORY_TABLE), name=HISTORY_TABLE)
    table.replace(spark, row_history(rows, status.where("status = 'ok'")))
    return table.read(spark)
