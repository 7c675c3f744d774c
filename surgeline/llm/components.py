"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgeline.config import materialize


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (long columns ``a`` and ``b``); root is the smallest node reachable.

    Alternates two steps until nothing changes: link every larger neighbour
    of a node to its smallest one, then every smaller neighbour likewise.
    The number of rounds grows with the logarithm of the longest path, each
    round is a few joins and aggregations of the links, and its result is
    written before the next one starts, so a lost executor costs one round.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b")).groupBy("node").agg(F.min("root").alias("root"))
        before = state
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("of"), F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest.withColumnRenamed("a", "of"), F.col("a") == F.col("of")).where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest))
        links = materialize(small.distinct(), "links")
