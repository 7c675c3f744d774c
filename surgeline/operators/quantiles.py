"""Exact percentiles of large groups, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgeline.config import materialize


def delay_percentiles(delays: DataFrame, group: str, delay: str = "delay", **percents: int) -> DataFrame:
    """Per ``group``: how many delays it has, the named percentiles and the largest one, in seconds.

    ``delay`` is in whole microseconds.  A percentile is the smallest delay that
    at least so many per cent of the group don't exceed.  Equal delays are
    counted first and the counts summed up per millisecond, so a window orders
    either one group's milliseconds or one millisecond's delays.
    """
    counts = materialize(delays.groupBy(group, F.col(delay).alias("lag")).agg(F.count(F.lit(1)).alias("n"))
                         .withColumn("milli", F.floor(F.col("lag") / 1000)), "delays")
    whole = Window.partitionBy(group)
    before = (counts.groupBy(group, "milli").agg(F.sum("n").alias("n"))
              .select(group, "milli", F.sum("n").over(whole).alias("total"),
                      (F.sum("n").over(whole.orderBy("milli")) - F.col("n")).alias("before")))
    place = F.col("before") + F.sum("n").over(Window.partitionBy(group, "milli").orderBy("lag"))
    placed = counts.join(before, [group, "milli"]).withColumn("place", place)
    return placed.groupBy(group).agg(
        F.sum("n").alias("delays"),
        *((F.min(F.when(F.col("place") * 100 >= F.col("total") * percent, F.col("lag"))) / 1e6).alias(name) for name, percent in percents.items()),
        (F.max("lag") / 1e6).alias("largest"))
