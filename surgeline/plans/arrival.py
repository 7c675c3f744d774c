"""How event time and arrival order interact: lateness, closing delay, delays.

Arrival order is ``broker_time``, then ``topic_partition``, then
``record_offset``.  These plans replay, over the whole table, what a
2-second watermark would decide if records arrived one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.config import SURGE_THRESHOLD, WINDOW_DURATION, materialize
from surgeline.operators.arrival import ARRIVAL_ORDER, window_closings
from surgeline.operators.windows import surges
from surgeline.sources.tables import read_table, timed_topic

DELAY_SECONDS = 2


def _arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Timed topic records: category, event time and the columns of arrival order."""
    timed = timed_topic(read_table(spark, tables, "event_topic"), keep=ARRIVAL_ORDER)
    return timed.where(F.col("event_time").isNotNull()).select(*ARRIVAL_ORDER, "emoji_type", "event_time")


def late_arrivals(spark: SparkSession, tables: str, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """Per window and category, rows a watermark keeps (``on_time``) and drops (``late``).

    A record is late when it arrives after the record that closes its window.
    The topic is decoded once, into a narrow table that is read twice.
    """
    arrivals = materialize(_arrivals(spark, tables), "arrivals")
    window = F.window("event_time", WINDOW_DURATION)
    placed = arrivals.withColumn("window", window).withColumn("window_end", F.col("window.end"))
    late = F.coalesce(F.struct(*ARRIVAL_ORDER) > F.col("closing"), F.lit(False))
    return (placed.join(window_closings(arrivals, delay_seconds), "window_end", "left")
            .groupBy("emoji_type", F.col("window.start").alias("window_start"))
            .agg(F.count_if(~late).alias("on_time"), F.count_if(late).alias("late")))


def publication_delay(spark: SparkSession, tables: str, delay_seconds: int = DELAY_SECONDS,
                      threshold: int = SURGE_THRESHOLD) -> DataFrame:
    """When each surge could first be published, and how long after its window ended.

    A surge closes at the broker time of the first record after which the
    largest event time, minus the delay, reaches the window end.
    """
    arrivals = materialize(_arrivals(spark, tables), "arrivals")
    closed = surges(arrivals, threshold).join(window_closings(arrivals, delay_seconds), "window_end", "left")
    closed_at = F.col("closing.broker_time")
    delay = (F.unix_micros(closed_at) - F.unix_micros(F.col("window_end"))) / F.lit(1_000_000.0)
    return closed.select("emoji_type", "window_start", "window_end", closed_at.alias("closed_at"),
                         delay.alias("delay_seconds"))


def arrival_delay_percentiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of broker delay after event time, per category.

    Percentiles are approximate (rank error about ``1/accuracy`` of the rows)
    and mergeable, so a hot category is summarised in parallel.
    """
    arrivals = _arrivals(spark, tables)
    delay = (F.unix_micros("broker_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    quantiles = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    summary = arrivals.groupBy("emoji_type").agg(F.count(F.lit(1)).alias("rows"), quantiles.alias("_q"))
    return summary.select("emoji_type", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                          F.col("_q")[2].alias("p99"))
