"""Connected components of a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrotally.workspace import materialize


def to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang a node's neighbours on the smallest node that it knows.

    ``edges`` has each link as (a, b) with a > b.  With ``larger_only``, every
    node moves its larger neighbours; otherwise its smaller ones and itself.
    Minimum and join instead of a neighbour list: a node may have any number
    of neighbours.
    """
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if larger_only:
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame, keep: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """(node, component) of every linked node; a component is its smallest node.

    ``links`` has columns a and b of any type with an order; nulls and
    self-links are ignored.  Alternates between moving larger and smaller
    neighbours until every node hangs directly on the smallest one of its
    component.  ``keep`` stores the links between steps.
    """
    edges = keep(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("two"))
        .where("two").select("a", "b").distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        edges = keep(to_smallest(to_smallest(edges, True), False))
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
