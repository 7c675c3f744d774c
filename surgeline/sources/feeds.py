"""Message feeds on files, and the audit log.

A feed folder holds messages (``value`` text, optional ``key``) partitioned
by ``topic``, so reading one subscriber's feed prunes every other partition.
With a Kafka connector on the classpath the same DataFrames can be written
with ``format("kafka")``: ``topic``, ``key`` and ``value`` are the columns
that sink expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Audit lines are headerless CSV: every field quoted, quotes doubled, null
# written as \N so that it stays distinct from empty text.  A text that begins
# with a backslash gets one more, so none can be taken for the null marker.
AUDIT_NULL = "\\N"
AUDIT_FIELDS = ("user_id", "emoji_type", "timestamp")
AUDIT_SCHEMA = "user_id string, emoji_type string, timestamp string"
AUDIT_WRITE_OPTIONS = {
    "header": "false", "quoteAll": "true", "quote": '"', "escape": '"',
    "nullValue": AUDIT_NULL, "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
AUDIT_READ_OPTIONS = {
    "header": "false", "quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n",
    "nullValue": AUDIT_NULL, "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def audit_lines(events: DataFrame) -> DataFrame:
    """The three audit fields in order: user id, category, time text as sent."""
    fields = (F.col(name).cast("string") for name in AUDIT_FIELDS)
    return events.select(*(F.when(field.startswith("\\"), F.concat(F.lit("\\"), field)).otherwise(field).alias(name)
                           for name, field in zip(AUDIT_FIELDS, fields)))


def write_audit_log(events: DataFrame, path: str) -> None:
    """Append one audit line per accepted event (batch)."""
    audit_lines(events).write.mode("append").options(**AUDIT_WRITE_OPTIONS).csv(path)


def read_audit_log(spark: SparkSession, path: str) -> DataFrame:
    """Read audit lines back losslessly."""
    lines = spark.read.schema(AUDIT_SCHEMA).options(**AUDIT_READ_OPTIONS).csv(path)
    return lines.select(*(F.when(F.col(name).startswith("\\"), F.substring(name, 2, 1 << 30)).otherwise(F.col(name)).alias(name)
                          for name in AUDIT_FIELDS))


def read_feed(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Messages of a feed folder; with ``topic``, only that partition is read."""
    feed = spark.read.parquet(path)
    return feed if topic is None else feed.where(F.col("topic") == F.lit(topic))


def write_feed(messages: DataFrame, path: str) -> None:
    """Append messages (with a ``topic`` column) to a feed folder (batch)."""
    messages.write.mode("append").partitionBy("topic").parquet(path)
