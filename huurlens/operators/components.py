"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them.

    ``links`` run from the larger to the smaller node.  With ``both_ways`` a node's larger
    neighbours move, otherwise the node itself and its smaller neighbours.
    """
    pairs = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    least = pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    joined = pairs.join(least, F.col("a") == F.col("node"))
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    else:
        moved = joined.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for a frame of two node columns.

    Both steps shrink the paths to each component's smallest node and repeat until the links
    no longer change, which takes few rounds even for long chains.  Nodes without links to
    others are not listed; null nodes link nothing.
    """
    first, second = links.columns
    pairs = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    current = pairs.where(F.col(f"`{first}`").isNotNull() & F.col(f"`{second}`").isNotNull() & (F.col("a") != F.col("b"))).distinct().checkpoint()
    state = None
    while True:
        current = _to_smallest(_to_smallest(current, True), False).checkpoint()
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = seen
