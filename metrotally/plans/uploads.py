"""Coordinate uploads: requests, column mappings and the coordinate table.

An upload request names files and, per file, pairs of (source column,
target column).  A request fails as a whole when a file name is unsafe
(absolute or containing ``..``), a mapped source column is missing from a
present file's header, or a target appears twice for one file; absent files
are skipped, and a request with no present file fails.  Requests run in
``requested_at`` order and each successful one replaces the coordinate
table, so the table holds the rows of the last successful request.

All checks are joins and aggregates over the manifest and the parsed
files; no file content passes through the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from metrotally.bands import COORDINATE_TARGETS
from metrotally.functions import grouped_to_bigint, grouped_to_double, null_if_token, trim_spaces
from metrotally.plans.tables import VersionedTable
from metrotally.sources.tables import read_table
from metrotally.sources.uploads import (
    header_positions,
    infer_column_types,
    null_token_fields,
    parsed_uploads,
    stripped_headers,
    upload_fields,
)
from metrotally.workspace import broadcast_if_small, job_folder, materialize

# Reasons a request fails, in the order the checks apply.
REASONS = ["unsafe_path", "unknown_column", "duplicate_target", "no_file"]

# Catalog name of the table the upload service maintains.
COORDINATE_TABLE = "coordinate"


def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, source_dir, "upload_manifest"),
            read_table(spark, source_dir, "upload_lines"))


def unsafe_path(c="file_name"):
    """An absolute path or one that climbs out of the upload folder."""
    col = F.col(c)
    return col.startswith("/") | col.startswith("\\") | col.rlike(r"^[A-Za-z]:") | col.contains("..")


def data_lines(upload_lines: DataFrame) -> DataFrame:
    """Non-blank lines after the header, with their fields."""
    return parsed_uploads(upload_lines).where((F.col("line_no") != 1) & ~F.col("blank")).select(
        "file_name", "line_no", "bad_bytes", "fields")


def file_checks(manifest: DataFrame, upload_lines: DataFrame) -> DataFrame:
    """Per (request, file): safety, presence, unknown source columns, duplicate targets."""
    present = upload_lines.select("file_name").distinct().withColumn("present", F.lit(True))
    headers = header_positions(parsed_uploads(upload_lines)).select(
        "file_name", F.col("header").alias("source_col"), F.lit(True).alias("known"))
    pairs = manifest.join(headers, ["file_name", "source_col"], "left")
    target_uses = Window.partitionBy("request_id", "file_name", "target_col")
    pairs = pairs.withColumn("_uses", F.count(F.lit(1)).over(target_uses))
    per_file = pairs.groupBy("request_id", "file_name").agg(
        F.max("requested_at").alias("requested_at"),
        F.max(F.col("known").isNull()).alias("has_unknown"),
        F.max(F.col("_uses") > 1).alias("duplicate_target"),
        F.collect_set(F.when(F.col("known").isNull(), F.col("source_col"))).alias("unknown_columns"),
    )
    return per_file.join(present, "file_name", "left").select(
        "request_id", "file_name", "requested_at",
        unsafe_path().alias("unsafe"),
        F.coalesce("present", F.lit(False)).alias("present"),
        "has_unknown", "duplicate_target", "unknown_columns",
    )


def request_status(manifest: DataFrame, upload_lines: DataFrame) -> DataFrame:
    """One row per request: status, first failing reason, files loaded and skipped, rows."""
    upload_lines = parsed_uploads(upload_lines)
    checks = file_checks(manifest, upload_lines)
    lines = data_lines(upload_lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("_lines"))
    checks = checks.join(lines, "file_name", "left")
    safe_present = ~F.col("unsafe") & F.col("present")
    per_request = checks.groupBy("request_id").agg(
        F.max("requested_at").alias("requested_at"),
        F.max("unsafe").alias("_unsafe"),
        F.max(safe_present & F.col("has_unknown")).alias("_unknown"),
        F.max("duplicate_target").alias("_dup"),
        F.count(F.when(safe_present, True)).cast("int").alias("files_loaded"),
        F.count(F.when(~F.col("unsafe") & ~F.col("present"), True)).cast("int").alias("files_skipped"),
        F.sum(F.when(safe_present, F.coalesce("_lines", F.lit(0)))).alias("_rows"),
    )
    reason = (
        F.when(F.col("_unsafe"), "unsafe_path")
        .when(F.col("_unknown"), "unknown_column")
        .when(F.col("_dup"), "duplicate_target")
        .when(F.col("files_loaded") == 0, "no_file")
    )
    return per_request.select(
        "request_id", "requested_at",
        F.when(reason.isNull(), "ok").otherwise("failed").alias("status"),
        reason.alias("reason"),
        "files_loaded", "files_skipped",
        F.when(reason.isNull(), F.coalesce("_rows", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows"),
    )


def mapped_values(manifest: DataFrame, upload_lines: DataFrame) -> DataFrame:
    """Per request, file, data line and mapping pair: the text of the mapped
    source field (NULL when a short line lacks it).  Pairs whose source the
    header lacks give no rows."""
    upload_lines = parsed_uploads(upload_lines)
    headers = header_positions(upload_lines).withColumnRenamed("header", "source_col")
    # Mapping pairs are request metadata: broadcast them after a size check.
    pairs = broadcast_if_small(manifest.join(headers, ["file_name", "source_col"]))
    return pairs.join(data_lines(upload_lines), "file_name").select(
        "request_id", "file_name", "line_no", "pair_no", "source_col", "target_col",
        F.get("fields", F.col("position")).alias("value"))


def ingest_requests(manifest: DataFrame, upload_lines: DataFrame,
                    status: DataFrame | None = None) -> DataFrame:
    """Rows of every successful request: one per data line of each present file,
    with the four coordinate targets as text (NULL when the file does not map them).

    A file's mapping becomes the positions of its four source fields, so every
    line is read once and never shuffled.
    """
    upload_lines = parsed_uploads(upload_lines)
    status = status if status is not None else materialize(request_status(manifest, upload_lines))
    ok = status.where(F.col("status") == "ok").select("request_id")
    headers = header_positions(upload_lines).withColumnRenamed("header", "source_col")
    pairs = manifest.join(ok, "request_id", "left_semi").where(~unsafe_path()).join(headers, ["file_name", "source_col"], "left")
    files = pairs.groupBy("request_id", "file_name").agg(
        *[F.max(F.when(F.col("target_col") == ko, F.col("position"))).alias(en) for ko, en in COORDINATE_TARGETS])
    return broadcast_if_small(materialize(files)).join(data_lines(upload_lines), "file_name").select(
        "request_id", "file_name", F.col("line_no").cast("int").alias("line_no"),
        *[F.get("fields", F.col(en)).alias(en) for _, en in COORDINATE_TARGETS], "bad_bytes",
    )


def typed_coordinates(ingested: DataFrame) -> DataFrame:
    """Coordinate rows typed: station number as digits without grouping commas,
    decimals for the position; missing tokens and unparsable numbers are NULL."""
    def value(c):
        return trim_spaces(null_if_token(c))

    return ingested.select(
        "request_id",
        grouped_to_bigint(value("station_no")).alias("station_no"),
        null_if_token("station_name").alias("station_name"),
        grouped_to_double(value("latitude")).alias("latitude"),
        grouped_to_double(value("longitude")).alias("longitude"),
    )


def last_successful(status: DataFrame) -> DataFrame:
    """The one request that succeeded last (by requested_at, then request_id)."""
    last = status.where(F.col("status") == "ok").agg(
        F.max(F.struct("requested_at", "request_id")).alias("_last")
    )
    return last.where(F.col("_last").isNotNull()).select(F.col("_last.request_id").alias("request_id"))


def coordinate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The coordinate table as the upload requests leave it, without writing it."""
    manifest, lines = _inputs(spark, source_dir)
    lines = parsed_uploads(lines)
    status = materialize(request_status(manifest, lines))
    typed = typed_coordinates(ingest_requests(manifest, lines, status))
    return typed.join(last_successful(status), "request_id", "left_semi").select(
        "station_no", "station_name", "latitude", "longitude"
    )


PREVIEW_ORDER = ["station_no", "station_name", "latitude", "longitude"]


@dataclass
class UploadRun:
    """Outcome of running the upload requests against the coordinate table."""

    table: VersionedTable
    status: DataFrame
    request_id: DataFrame
    rows_written: int
    rows_read: int

    def preview(self, spark: SparkSession, n: int = 20) -> DataFrame:
        return preview_rows(self.table.read(spark), n)


def preview_rows(table: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in (station_no, station_name, latitude, longitude) order, NULLs first."""
    return table.select(*PREVIEW_ORDER).orderBy(*[F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]).limit(n)


def run_coordinate_upload(spark: SparkSession, source_dir: str, folder: str | None = None) -> UploadRun:
    """Run the stored upload requests and overwrite the coordinate table."""
    return run_requests(spark, *_inputs(spark, source_dir), folder or job_folder(spark, "coordinate"))


def run_requests(spark: SparkSession, manifest: DataFrame, lines: DataFrame, out: str) -> UploadRun:
    """Run the upload requests and overwrite the coordinate table.

    Writes the request audit, the skipped files and the lines with
    undecodable bytes next to the table, then reads the table back and
    counts it.
    """
    lines = parsed_uploads(lines)
    status = materialize(request_status(manifest, lines))
    status.write.mode("overwrite").parquet(f"{out}/requests")
    checks = file_checks(manifest, lines)
    checks.where(~F.col("unsafe") & ~F.col("present")).select("request_id", "file_name") \
        .write.mode("overwrite").parquet(f"{out}/skipped_files")
    ingested = ingest_requests(manifest, lines, status)
    last = materialize(last_successful(status))
    chosen = ingested.join(last, "request_id", "left_semi")
    chosen.where("bad_bytes").select("request_id", "file_name", "line_no") \
        .write.mode("overwrite").parquet(f"{out}/undecodable_lines")
    rows = typed_coordinates(chosen).select(*PREVIEW_ORDER)
    table = VersionedTable(f"{out}/table", name=COORDINATE_TABLE)
    observation = Observation("coordinate_write")
    table.replace(spark, rows.observe(observation, F.count(F.lit(1)).alias("rows")))
    written = int(observation.get["rows"])
    read_back = table.read(spark).count()
    run = UploadRun(table, status, last, written, read_back)
    # The load's log: counts written and read back, and the first rows.
    last.select(
        "request_id", F.lit(written).cast("bigint").alias("rows_written"),
        F.lit(read_back).cast("bigint").alias("rows_read"),
    ).write.mode("overwrite").parquet(f"{out}/report")
    run.preview(spark).write.mode("overwrite").parquet(f"{out}/preview")
    return run


def coordinate_upload(spark: SparkSession, source_dir: str) -> DataFrame:
    """The coordinate table after running every upload request."""
    run = run_coordinate_upload(spark, source_dir)
    return run.table.read(spark).select(*PREVIEW_ORDER)


# ---------------------------------------------------------------------------
# Jobs


def csv_scan_encoded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uploaded CP949 CSV files as text fields with the header name of their position."""
    _, lines = _inputs(spark, source_dir)
    return upload_fields(lines)


def strip_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header names of each uploaded file without surrounding white space."""
    _, lines = _inputs(spark, source_dir)
    return stripped_headers(lines)


def null_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uploaded fields with the usual missing-value tokens as NULL."""
    _, lines = _inputs(spark, source_dir)
    return null_token_fields(lines)


def infer_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """A type per column of each uploaded file, grouped digits read as numbers."""
    _, lines = _inputs(spark, source_dir)
    return infer_column_types(lines)


def rename_mapped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each mapping pair with ``ok`` false for files where two pairs share a target."""
    manifest, _ = _inputs(spark, source_dir)
    uses = Window.partitionBy("request_id", "file_name", "target_col")
    per_file = Window.partitionBy("request_id", "file_name")
    flagged = manifest.withColumn("_dup", (F.count(F.lit(1)).over(uses) > 1).cast("int"))
    return flagged.withColumn("ok", F.max("_dup").over(per_file) == 0).select(
        "request_id", "file_name", "pair_no", "source_col", "target_col", "ok"
    )


RENAME_MAPPED_SQL = """
SELECT request_id, file_name, pair_no, source_col, target_col,
       max(n) OVER (PARTITION BY request_id, file_name) = 1 AS ok
FROM (SELECT *, count(*) OVER (PARTITION BY request_id, file_name, target_col) AS n
      FROM upload_manifest)
"""


def select_mapped_split(manifest: DataFrame, upload_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mapped source fields of each safe, present (request, file), and the failures.

    A (request, file) whose pairs name a column the file lacks gives no rows
    and appears in the failures with the unknown names.
    """
    upload_lines = parsed_uploads(upload_lines)
    checks = materialize(file_checks(manifest, upload_lines))
    usable = checks.where(~F.col("unsafe") & F.col("present"))
    failed = usable.where(F.col("has_unknown")).select("request_id", "file_name", "unknown_columns")
    good = usable.where(~F.col("has_unknown")).select("request_id", "file_name")
    pairs = manifest.join(good, ["request_id", "file_name"], "left_semi")
    rows = mapped_values(pairs, upload_lines).select(
        "request_id", "file_name", F.col("line_no").cast("int").alias("line_no"),
        "pair_no", "source_col", "value",
    )
    return rows, failed


def select_mapped(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Only the mapped source columns of each requested file, in mapping order.

    Files naming an unknown source column are written to a failure report.
    """
    manifest, lines = _inputs(spark, source_dir)
    rows, failed = select_mapped_split(manifest, lines)
    failed.write.mode("overwrite").parquet(f"{out_dir or job_folder(spark, 'select_mapped')}/failed")
    return rows


def manifest_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each successful request, the mapped text of every present file's lines.

    Writes the per-request audit (why a request failed, which files were
    skipped) next to the result.
    """
    manifest, lines = _inputs(spark, source_dir)
    lines = parsed_uploads(lines)
    status = materialize(request_status(manifest, lines))
    out = out_dir or job_folder(spark, "manifest_ingest")
    status.write.mode("overwrite").parquet(f"{out}/requests")
    file_checks(manifest, lines).where(~F.col("unsafe") & ~F.col("present")) \
        .select("request_id", "file_name").write.mode("overwrite").parquet(f"{out}/skipped_files")
    return ingest_requests(manifest, lines, status).drop("bad_bytes")


def upload_request_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per upload request: status, reason of failure, files loaded and skipped, rows."""
    manifest, lines = _inputs(spark, source_dir)
    return request_status(manifest, lines)


def coordinate_append(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append every successful request's rows to the coordinate table, tagged by request; returns these rows.

    What the table held before stays.  A request is a batch, so running the
    same requests again adds nothing.
    """
    manifest, lines = _inputs(spark, source_dir)
    table = VersionedTable(f"{out_dir or job_folder(spark, 'coordinate_append')}/table", name=COORDINATE_TABLE)
    lines = parsed_uploads(lines)
    table.append_batches(spark, typed_coordinates(ingest_requests(manifest, lines)), "request_id")
    requests = broadcast_if_small(manifest.select("request_id").distinct())
    return table.read(spark).join(requests, "request_id", "left_semi").select("request_id", *PREVIEW_ORDER)


def write_uploads(spark: SparkSession, rows: DataFrame, choices: DataFrame, folder: str) -> list[str]:
    """Write each request's rows to the table and in the mode chosen for it; returns the tables' names.

    ``choices`` has request_id, requested_at, table_name and mode (``overwrite``
    or ``append``) of the successful requests.  What a table held before its
    last overwrite is lost anyway, so each table is written once: with the rows
    from that request on, or, without one, by adding all rows to what it holds.
    A request that is appended again replaces its own rows.
    """
    turn = F.struct("requested_at", "request_id")
    restart = F.max(F.when(F.col("mode") == "overwrite", turn)).over(Window.partitionBy("table_name"))
    lasting = choices.withColumn("restart", restart).where(F.col("restart").isNull() | (turn >= F.col("restart")))
    loads = materialize(lasting.select("request_id", "table_name", F.col("restart").isNotNull().alias("restarted")))
    loaded = materialize(rows.join(loads, "request_id"))
    # One row a table comes to the Spark driver: its name and whether it starts anew.
    tables = loads.select("table_name", "restarted").distinct().orderBy("table_name").collect()
    for name, restarted in tables:
        table = VersionedTable(f"{folder}/{name}", name=name)
        content = loaded.where(F.col("table_name") == name).drop("table_name", "restarted")
        if restarted:
            table.replace(spark, content)
        else:
            table.append_batches(spark, content, "request_id")
    return [name for name, _ in tables]


def weekly_tables(status: DataFrame) -> DataFrame:
    """One table a week, named by its Monday (UTC): its first successful request overwrites it, later ones append."""
    day = F.to_date(F.date_format(F.to_utc_timestamp("requested_at", F.current_timezone()), "yyyy-MM-dd"))
    monday = F.date_format(F.date_trunc("week", day), "yyyyMMdd")
    named = status.where("status = 'ok'").select(
        "request_id", "requested_at", F.concat(F.lit(f"{COORDINATE_TABLE}_"), monday).alias("table_name"))
    nth = F.row_number().over(Window.partitionBy("table_name").orderBy("requested_at", "request_id"))
    return named.withColumn("mode", F.when(nth == 1, "overwrite").otherwise("append"))


def upload_to_table(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coordinate uploads loaded into one table a week; all rows of these tables.

    The outcome of every request, with the reason if it failed, is stored in ``requests``.
    """
    manifest, lines = _inputs(spark, source_dir)
    out = out_dir or job_folder(spark, "upload_to_table")
    lines = parsed_uploads(lines)
    request_status(manifest, lines).write.mode("overwrite").parquet(f"{out}/requests")
    status = spark.read.parquet(f"{out}/requests")
    rows = typed_coordinates(ingest_requests(manifest, lines, status))
    names = write_uploads(spark, rows, weekly_tables(status), out)
    result = spark.createDataFrame([], "table_name string, request_id long, station_no long, station_name string, latitude double, longitude double")
    for name in names:
        result = result.unionByName(spark.table(name).select(F.lit(name).alias("table_name"), "request_id", *PREVIEW_ORDER))
    return result


def load_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows written by the last successful request and rows read back from the table."""
    run = run_coordinate_upload(spark, source_dir)
    return run.request_id.select(
        "request_id",
        F.lit(run.rows_written).cast("bigint").alias("rows_written"),
        F.lit(run.rows_read).cast("bigint").alias("rows_read"),
    )


def preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 20 rows of the loaded coordinate table in a stated order."""
    run = run_coordinate_upload(spark, source_dir)
    return run.preview(spark, 20)


def json_records(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each coordinate row as a JSON object keyed by the Korean column names, NULLs kept."""
    rows = coordinate_rows(spark, source_dir)
    korean = rows.select(*[F.col(en).alias(ko) for ko, en in COORDINATE_TARGETS])
    korean.write.mode("overwrite").option("ignoreNullFields", "false").json(
        out_dir or job_folder(spark, "coordinate_json")
    )
    return korean.select(
        F.to_json(F.struct(*[F.col(ko) for ko, _ in COORDINATE_TARGETS]),
                  {"ignoreNullFields": "false"}).alias("json")
    )
