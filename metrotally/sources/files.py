"""Real CSV files, read by path into the shapes of the raw line tables.

A folder holds files, or for each file a folder ``file_name=<name>`` with the
parts that several tasks wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _name(files: DataFrame, plain: Column) -> Column:
    """The name of a row's file: that of its folder if it is a part, else ``plain``."""
    return (F.col("file_name").cast("string") if "file_name" in files.columns else plain).alias("file_name")


def ridership_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) of the yearly UTF-8 files at ``path``, without their header lines.

    Every part of a file has its header.  Large files are read in splits, so
    ``line_no`` only tells lines apart.
    """
    # A separator that no file has and no quotes: every line is one field.
    whole = spark.read.schema("line string").options(header=True, sep="\u0001", quote="").csv(path)
    return whole.select(
        _name(whole, F.col("_metadata.file_name")), (F.monotonically_increasing_id() + 2).alias("line_no"), "line")


def upload_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, raw) of the uploaded coordinate files at ``path``, bytes as they are.

    An upload lists stations, so a file fits into one row and has one part.
    """
    files = spark.read.format("binaryFile").load(path)
    # Latin-1 maps every byte to one character and back.
    text = F.regexp_replace(F.decode("content", "ISO-8859-1"), "\n$", "")
    return files.select(
        _name(files, F.element_at(F.split("path", "/"), -1)), F.posexplode(F.split(text, "\n")).alias("at", "line")
    ).select("file_name", (F.col("at") + 1).alias("line_no"), F.encode("line", "ISO-8859-1").alias("raw"))
