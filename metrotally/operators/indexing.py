"""Gap-free row numbering in a stated order, at any scale.

A global ``row_number()`` would pull every row into one task, and
``monotonically_increasing_id`` leaves gaps.  Here rows are range-
partitioned on the order (Spark samples the keys, so a key holding a large
share of rows is split across tasks when the order continues past it),
sorted within each partition and counted per partition.  A row's number is
the count of all earlier partitions plus its position in its own.  The
partitioned rows are checkpointed once so the counts and the numbering read
the same partitions even after an executor is lost.

The table of per-partition offsets has one row per partition: its size is
bounded by the partition count, never by the data, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrotally.workspace import materialize

_PID = "_part"
_MID = "_mono"


def dense_index(df: DataFrame, order: list[Column | str], name: str = "idx",
                start: int = 0, partitions: int | None = None) -> DataFrame:
    """Add ``name`` numbering the rows ``start``, ``start + 1``, ... in ``order``.

    Ties in ``order`` are numbered in an arbitrary order; give a total order
    for a fixed numbering.  NULLs sort first.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = materialize(
        ranged.select("*", F.spark_partition_id().alias(_PID),
                      F.monotonically_increasing_id().alias(_MID))
    )
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PID, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    # Position within the partition: the id minus the partition's base id.
    position = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    numbered = tagged.join(F.broadcast(offsets), _PID).withColumn(
        name, F.col("_offset") + position + F.lit(start)
    )
    return numbered.drop(_PID, _MID, "_offset")


def prefixed_id(idx, prefix: str) -> Column:
    """Text id made of a fixed prefix and a number in plain decimal digits."""
    col = F.col(idx) if isinstance(idx, str) else idx
    return F.concat(F.lit(prefix), col.cast("string"))
