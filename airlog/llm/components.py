"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlog.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    lowest = both.groupBy(F.col("node").alias("at")).agg(F.least(F.min("parent"), F.col("at")).alias("low"))
    return (both.where("parent > node").join(lowest, F.col("node") == F.col("at"))
            .select(F.col("parent").alias("node"), F.col("low").alias("parent")))


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    lowest = links.groupBy(F.col("node").alias("at")).agg(F.min("parent").alias("low"))
    others = (links.join(lowest, F.col("node") == F.col("at")).where("parent > low")
              .select(F.col("parent").alias("node"), F.col("low").alias("parent")))
    return others.unionByName(lowest.select(F.col("at").alias("node"), F.col("low").alias("parent"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For every linked ``node`` that is not the smallest of its component, that smallest one as ``parent``.

    ``links`` has the columns ``node`` and ``parent`` with ``node > parent``.  Links are
    rewired in alternating star steps until nothing changes, which takes a number of
    rounds that grows with the logarithm of the component size.  No step gathers the
    neighbours of a node: each uses their minimum only.  Every round is written to the
    shared folder, so a lost executor costs at most one round.
    """
    mark = None
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "parent"))).first()
        if now == mark or now[0] == 0:
            return links
        mark = now
