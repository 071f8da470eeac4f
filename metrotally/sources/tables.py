"""The raw tables of the ridership service, stored as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrotally.bands import BAND_COLUMNS

# Schemas of the raw tables, so scans never infer and always prune.
_RIDERSHIP_ROWS = ", ".join(
    ["file_name string", "line_no bigint", "service_date string",
     "station_no string", "station_name string", "direction string"]
    + [f"{b} string" for b in BAND_COLUMNS]
    + ["total string"]
)

TABLES = {
    "ridership_rows": _RIDERSHIP_ROWS,
    "ridership_lines": "file_name string, line_no bigint, line string",
    "upload_lines": "file_name string, line_no int, raw binary",
    "upload_manifest": (
        "request_id bigint, file_name string, pair_no int, source_col string, "
        "target_col string, requested_at timestamp"
    ),
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan ``<source_dir>/<name>.parquet`` with its declared schema."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(path)
