"""Relational databases over JDBC: replace a table from a DataFrame, read it back.

The coordinate table is published to a database under its Korean column
names.  Writes replace the table (schema included) and commit per
partition; reads can be split over a numeric column so that a large table
is fetched by many tasks instead of one connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrotally.bands import COORDINATE_TARGETS


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                mode: str = "overwrite", batch_size: int = 10000) -> None:
    """Create or replace ``table`` with the rows of ``df`` (``mode='append'`` adds rows)."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
               partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """The whole database table; split into ``partitions`` ranges of ``partition_column`` when given."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def publish_coordinates(coordinates: DataFrame, url: str, table: str,
                        properties: dict[str, str] | None = None) -> DataFrame:
    """Replace the database table with the coordinate rows under their Korean names,
    then read the whole table back under the English names."""
    korean = coordinates.select(*[F.col(en).alias(ko) for ko, en in COORDINATE_TARGETS])
    write_table(korean, url, table, properties)
    back = read_table(coordinates.sparkSession, url, table, properties)
    return back.select(*[F.col(ko).alias(en) for ko, en in COORDINATE_TARGETS])
