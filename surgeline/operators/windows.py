"""Event-time window counts, the surge threshold and the result shaping.

Counts are plain ``groupBy`` aggregations: Spark runs a partial count before
the shuffle, so a category that holds a third of all events costs one row
per task and window, not one row per event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgeline.config import SURGE_THRESHOLD, WATERMARK_DELAY, WINDOW_DURATION


def window_counts(events: DataFrame, duration: str = WINDOW_DURATION, time_col: str = "event_time",
                  key: str = "emoji_type", weight: str | None = None) -> DataFrame:
    """Rows per key in tumbling, epoch-aligned ``[start, end)`` windows.

    Duplicates count; rows without an event time are in no window; windows
    with no rows give no row.  ``weight`` names a column to sum instead of
    counting rows (used by the end-of-stream marker, which weighs 0).
    """
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return (events.where(F.col(time_col).isNotNull())
            .groupBy(F.window(time_col, duration).alias("window"), key)
            .agg(measure.alias("count")))


def flatten_windows(counts: DataFrame, key: str = "emoji_type", count: str = "count") -> DataFrame:
    """Unnest the window into ``window_start`` and ``window_end``; expose ``count``."""
    return counts.select(key, F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), F.col(count).alias("count"))


def filter_threshold(counts: DataFrame, threshold: int = SURGE_THRESHOLD) -> DataFrame:
    """Keep counts strictly above ``threshold``: 220 is dropped, 221 kept."""
    return counts.where(F.col("count") > F.lit(threshold))


def scale_counts(counts: DataFrame, divisor: int = 1) -> DataFrame:
    """Add ``scaled_count``, ``count`` integer-divided by ``divisor`` (1 copies it)."""
    if int(divisor) != divisor or divisor < 1:
        raise ValueError("divisor must be a positive integer")
    return counts.withColumn("scaled_count", F.expr(f"`count` div {int(divisor)}"))


def representatives(category: Column | str = "emoji_type", scaled: Column | str = "scaled_count") -> Column:
    """``[category]`` for a positive scaled count, else an empty array."""
    category = F.col(category) if isinstance(category, str) else category
    scaled = F.col(scaled) if isinstance(scaled, str) else scaled
    return F.when(scaled > 0, F.array(category)).otherwise(F.array().cast("array<string>"))


def emit_representatives(scaled: DataFrame) -> DataFrame:
    """One row per surge whatever its size; a non-positive scaled count gives none."""
    return scaled.select(F.explode(representatives()).alias("emoji_type"),
                         "window_start", "window_end", "count")


def with_lateness(events: DataFrame, delay: str = WATERMARK_DELAY, time_col: str = "event_time") -> DataFrame:
    """Watermark on event time: later rows for already closed windows are dropped.

    The watermark is the largest event time seen, across all categories,
    minus ``delay``.  Dropped rows have no side output.  On a batch DataFrame
    this is a no-op.
    """
    return events.withWatermark(time_col, delay)


def surges(timed: DataFrame, threshold: int = SURGE_THRESHOLD, duration: str = WINDOW_DURATION,
           weight: str | None = None) -> DataFrame:
    """Windows and categories over the threshold, as flat results.

    ``emoji_type, window_start, window_end, count``: the count is unscaled and
    each surge gives exactly one row.
    """
    counts = flatten_windows(window_counts(timed, duration, weight=weight))
    return emit_representatives(scale_counts(filter_threshold(counts, threshold)))


def ingest_rate(events: DataFrame, duration: str = "1 second", key: str = "user_id") -> DataFrame:
    """Submissions per user and event-time second; idle seconds give no row."""
    return flatten_windows(window_counts(events, duration, key=key), key=key)
