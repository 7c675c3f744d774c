"""Arrival-order analysis: when a watermark closes each window.

A streaming watermark is the largest event time seen so far, less a delay.
The record that closes a window is therefore the first to arrive among all
records whose event time is at least the window's end plus the delay.  That
is a minimum over event seconds, so a table is audited by aggregation, without
sorting its records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgeline.config import WINDOW_DURATION

ARRIVAL_ORDER = ("broker_time", "topic_partition", "record_offset")


def window_closings(records: DataFrame, delay_seconds: int, duration: str = WINDOW_DURATION,
                    order: tuple[str, ...] = ARRIVAL_ORDER, stretch: int = 3600) -> DataFrame:
    """Per window that holds records: ``window_end`` and ``closing``, the ``order`` columns of the record that closes it.

    ``records`` has a whole-second ``event_time`` (rows without one are
    ignored) and the ``order`` columns.  ``closing`` is null for a window that
    nothing closes.  The running minimum is taken within stretches of
    ``stretch`` event seconds; one row per stretch carries it across.
    """
    first = (records.where(F.col("event_time").isNotNull()).groupBy("event_time")
             .agg(F.min(F.struct(*order)).alias("first")))
    needed = F.unix_seconds(F.window("event_time", duration)["end"]) + F.lit(delay_seconds)
    reached = first.select(F.unix_seconds("event_time").alias("at"), "first", F.lit(False).alias("asked"))
    asked = first.select(needed.alias("at"), F.lit(None).cast(first.schema["first"].dataType).alias("first"), F.lit(True).alias("asked"))
    seconds = (reached.unionByName(asked).groupBy("at").agg(F.min("first").alias("first"), F.max("asked").alias("asked"))
               .withColumn("part", F.floor(F.col("at") / F.lit(stretch))))
    onward = Window.partitionBy("part").orderBy(F.col("at").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.orderBy(F.col("part").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = seconds.groupBy("part").agg(F.min("first").alias("first")).select("part", F.min("first").over(later).alias("later"))
    return (seconds.withColumn("here", F.min("first").over(onward)).where("asked").join(carried, "part")
            .select(F.timestamp_seconds(F.col("at") - F.lit(delay_seconds)).alias("window_end"), F.least("here", "later").alias("closing")))
