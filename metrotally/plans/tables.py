"""Table maintenance: versioned replacement, appends, generated keys, yearly partitions.

Parquet files cannot be updated in place, and overwriting a path that the
same plan reads destroys it.  Tables are therefore catalog tables whose
location points at immutable, fully written versions:

* ``VersionedTable.replace`` writes a complete new version, then points the
  table at it.  A failed write leaves the table on its previous version.
* ``VersionedTable.update`` does the same for single partitions, and only for
  those in which a value changes.
* ``YearTable`` is a table partitioned by year; loading years replaces only
  their partitions, and single years can be emptied or dropped.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from metrotally.operators.indexing import dense_index
from metrotally.workspace import broadcast_if_small


def _new_table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


class VersionedTable:
    """A catalog table replaced version by version under ``folder``."""

    def __init__(self, folder: str, name: str | None = None):
        self.folder = folder.rstrip("/")
        self.name = name or _new_table_name("metrotally")
        self.version = 0
        # Folders that this object wrote: those in use by partition (None: all others), and those replaced, with the time.
        self.in_use: dict[int | None, str] = {}
        self.replaced: list[tuple[float, str]] = []

    def _new_version(self) -> str:
        self.version += 1
        # A name of its own, so that a later process can replace the table in the same folder.
        return f"{self.folder}/{_new_table_name(f'v{self.version:05d}')}"

    def replace(self, spark: SparkSession, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version and point the table at it."""
        path = self._new_version()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with unsorted_writes(spark):
            writer.parquet(path)
        if spark.catalog.tableExists(self.name) and (partition_by or self.partition_columns(spark)):
            # Partitions keep their own places, so they are entered anew.
            # Only the entry goes: the files of earlier versions are not the catalog's.
            spark.sql(f"DROP TABLE {self.name}")
        if spark.catalog.tableExists(self.name):
            spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{path}'")
            known = {c.lower() for c in spark.table(self.name).columns}
            added = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name.lower() not in known]
            if added:
                spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({', '.join(added)})")
            spark.catalog.refreshTable(self.name)
        else:
            spark.sql(f"CREATE TABLE {self.name} USING parquet LOCATION '{path}'")
        if partition_by:
            spark.sql(f"MSCK REPAIR TABLE {self.name}")
        self.replaced += [(time.time(), folder) for folder in self.in_use.values()]
        self.in_use = {None: path}
        return self.version

    def update(self, spark: SparkSession, changes: dict[str, Column]) -> list[int]:
        """Set columns to new values in all rows of a table partitioned by one whole-number column.

        Partitions in which no value changes are not written again.  Each other
        one is written in full before the table points at it, so a failed
        update leaves every row readable, and running it again completes it.
        Rows stay with the tasks that read them, so nothing is shuffled.
        Returns the partitions written.
        """
        [key] = self.partition_columns(spark)
        held = self.read(spark)
        changed = reduce(or_, (~F.col(name).eqNullSafe(value) for name, value in changes.items()))
        touched = sorted(row[0] for row in held.where(changed).select(key).distinct().collect())
        if not touched:
            return []
        path = self._new_version()
        rows = held.where(F.col(key).isin(touched)).withColumns(changes)
        with unsorted_writes(spark):
            rows.write.partitionBy(key).parquet(path)
        for value in touched:
            spark.sql(f"ALTER TABLE {self.name} PARTITION ({key}={value}) SET LOCATION '{path}/{key}={value}'")
            if value in self.in_use:
                self.replaced.append((time.time(), self.in_use[value]))
            elif None in self.in_use:
                self.replaced.append((time.time(), f"{self.in_use[None]}/{key}={value}"))
            self.in_use[value] = f"{path}/{key}={value}"
        spark.catalog.refreshTable(self.name)
        return touched

    def remove_replaced(self, spark: SparkSession, after_seconds: float) -> int:
        """Delete what this object wrote and replaced at least ``after_seconds`` ago; returns the number of folders.

        Readers that opened the table earlier have that long to finish.  What
        other processes wrote stays.
        """
        due = [folder for at, folder in self.replaced if time.time() - at >= after_seconds]
        for folder in due:
            place = spark._jvm.org.apache.hadoop.fs.Path(folder)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
        self.replaced = [(at, folder) for at, folder in self.replaced if folder not in due]
        return len(due)

    def partition_columns(self, spark: SparkSession) -> list[str]:
        return [c.name for c in spark.catalog.listColumns(self.name) if c.isPartition]

    def append_batches(self, spark: SparkSession, df: DataFrame, batch: str) -> None:
        """Add rows to the table, each value of ``batch`` as one batch.

        A batch that is sent again replaces its earlier rows instead of
        doubling them; all other rows stay, also those without a batch.  A
        table that was not kept in batches so far is first written as one.
        """
        if spark.catalog.tableExists(self.name) and self.partition_columns(spark) != [batch]:
            held = self.read(spark)
            if batch in held.columns:
                held = held.join(df.select(batch).distinct(), batch, "left_anti")
            self.replace(spark, held.unionByName(df, allowMissingColumns=True), [batch])
        elif spark.catalog.tableExists(self.name):
            missing = [F.lit(None).alias(c) for c in spark.table(self.name).columns if c not in df.columns]
            rows = df.select("*", *missing).select(*spark.table(self.name).columns)
            with dynamic_overwrite(spark):
                rows.write.insertInto(self.name, overwrite=True)
        else:
            self.replace(spark, df, [batch])

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def dynamic_overwrite(spark: SparkSession) -> AbstractContextManager[None]:
    """Let an overwriting insert replace only the partitions it has rows for."""
    return _setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic")


def unsorted_writes(spark: SparkSession, open_files: int = 20) -> AbstractContextManager[None]:
    """Let a task write to several partitions at once instead of sorting its rows by partition first.

    Only the rows of partitions beyond the first ``open_files`` of a task are sorted.
    """
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(open_files))


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to the table at ``path``; earlier rows are never replaced."""
    df.write.mode("append").parquet(path)


def append_batches(df: DataFrame, path: str, batch: str) -> None:
    """Append rows to the table at ``path``, each value of ``batch`` as one batch in a partition of its own.

    A batch that is sent again takes the place of its earlier rows; all other
    batches stay.  Gathering a batch first keeps its files few.
    """
    df.hint("rebalance", F.col(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        batch).parquet(path)


def batch_numbers(df: DataFrame, batch_col: str, name: str) -> DataFrame:
    """Tag rows with the 1-based position of their ``batch_col`` value in sorted order.

    Only the distinct batch values are numbered, so the numbering costs one
    small aggregate, not a sort of the rows.
    """
    batches = df.select(batch_col).distinct()
    numbered = broadcast_if_small(dense_index(batches, [F.col(batch_col)], "_b", start=1))
    return df.join(numbered, batch_col).withColumn(name, F.col("_b").cast("int")).drop("_b")


def append_keyed(spark: SparkSession, df: DataFrame, path: str, order: list[Column], key: str) -> DataFrame:
    """Append ``df`` with generated keys that continue the stored ones.

    Keys run consecutively in ``order`` from one more than the largest key
    already in the table (1 for an empty table).  The keyed rows are
    checkpointed before the append so a re-evaluation cannot see a new
    maximum.  Assumes a single writer at a time.
    """
    current = read_if_exists(spark, path)
    start = 1
    if current is not None:
        top = current.agg(F.max(key)).first()[0]
        start = 1 if top is None else int(top) + 1
    keyed = dense_index(df, order, key, start=start)
    append_rows(keyed, path)
    return keyed


class YearTable:
    """A catalog table partitioned by ``year`` stored under ``folder``."""

    def __init__(self, folder: str, name: str | None = None):
        self.folder = folder.rstrip("/")
        self.name = name or _new_table_name("ridership_years")
        self.loads = 0

    def create_if_missing(self, spark: SparkSession, schema_ddl: str) -> None:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema_ddl}) USING parquet "
            f"PARTITIONED BY (year) LOCATION '{self.folder}'"
        )

    def load_years(self, spark: SparkSession, df: DataFrame, years: list[int | None]) -> dict[int | None, int]:
        """Replace the partitions of ``years`` that have rows in ``df``; other years stay.

        A year's rows are gathered into files of the session's advisory
        partition size, however many tasks read them.  Returns the rows written
        per year, counted by the tasks that write them.
        """
        columns = [f.name for f in spark.table(self.name).schema.fields]
        if not years:
            return {}
        counts = [F.count_if(F.col("year").eqNullSafe(F.lit(year))).alias(f"n{i}") for i, year in enumerate(years)]
        written = Observation()
        with dynamic_overwrite(spark):
            df.select(*columns).hint("rebalance", F.col("year")).observe(written, *counts).write.insertInto(
                self.name, overwrite=True)
        return {year: written.get[f"n{i}"] for i, year in enumerate(years) if written.get.get(f"n{i}")}

    def truncate_year(self, spark: SparkSession, year: int) -> None:
        """Empty one year; the schema and the other years stay."""
        data_cols = [f for f in spark.table(self.name).schema.fields if f.name != "year"]
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
        spark.sql(
            f"INSERT OVERWRITE TABLE {self.name} PARTITION (year={int(year)}) "
            f"SELECT {nulls} FROM VALUES (1) AS v(x) WHERE false"
        )

    def drop_year(self, spark: SparkSession, year: int) -> None:
        """Remove one year's rows and partition; an absent year is not an error."""
        self.truncate_year(spark, year)
        spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION (year={int(year)})")

    def partitions(self, spark: SparkSession) -> DataFrame:
        return spark.sql(f"SHOW PARTITIONS {self.name}")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)

    def row_counts(self, spark: SparkSession) -> DataFrame:
        return self.read(spark).groupBy("year").agg(F.count(F.lit(1)).alias("row_count"))
