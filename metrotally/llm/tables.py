"""Tables of text: reading them, storing intermediate results, common columns."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrotally.workspace import job_folder

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage: what follows survives the loss of an executor without
    computing ``df`` again, and reads the same rows every time.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    pure = F.octet_length(text) == F.char_length(text)
    return F.when(pure, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def broadcast_ids(ids: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Mark stored rows of a few numbers for broadcast if they are few enough.

    ``ids`` must be a stored table with fixed-width columns, so the row count,
    which Parquet keeps in its footers, bounds the bytes.  A larger table is
    returned as it is, and Spark shuffles both sides of the join.
    """
    return F.broadcast(ids) if ids.count() <= max_rows else ids
