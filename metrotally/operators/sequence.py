"""Running values along the lines of a file, without one task per file.

A file may hold a large share of all lines, so a window partitioned by
file alone would put that share in one task.  Lines are cut into blocks of
``block_lines`` consecutive line numbers: the running value is computed
inside each block (a window over at most ``block_lines`` rows) and
combined with the value carried over from all earlier blocks (a window over
one row per block).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_LINES = 1 << 16


def prior_max(df: DataFrame, group: str, order: str, value: str, name: str,
              block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Add ``name``: the greatest ``value`` among rows of the same ``group`` with
    a smaller ``order`` (NULL when there is none).  ``order`` must be an integer
    column, unique within a group."""
    block = F.floor(F.col(order) / F.lit(block_lines))
    with_block = df.withColumn("_block", block)
    in_block = Window.partitionBy(group, "_block").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = with_block.withColumn("_local_max", F.max(value).over(in_block))
    block_max = with_block.groupBy(group, "_block").agg(F.max(value).alias("_block_max"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = block_max.select(
        group, "_block", F.max("_block_max").over(earlier).alias("_carried")
    )
    return (
        local.join(carried, [group, "_block"], "left")
        .withColumn(name, F.greatest("_local_max", "_carried"))
        .drop("_block", "_local_max", "_carried")
    )
