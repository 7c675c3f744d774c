"""Kafka transport for the pipeline's topics.

The jobs consume and produce DataFrames shaped like the event topic table
(``topic_partition, record_offset, broker_time, record_key, record_value``)
and like messages (``topic``, ``key``, ``value``).  These helpers map Kafka's
source columns to that shape and set the sink options, so a deployment with
the ``spark-sql-kafka`` connector on the classpath runs the same jobs on
brokers instead of folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

# Producer batching of the ingest service: send after at most 500 ms.
INGEST_LINGER_MS = 500


def as_topic_records(kafka_rows: DataFrame) -> DataFrame:
    """Kafka source rows (``partition, offset, timestamp, key, value``) as topic records."""
    return kafka_rows.select(F.col("partition").alias("topic_partition"), F.col("offset").alias("record_offset"),
                             F.col("timestamp").alias("broker_time"), F.col("key").alias("record_key"),
                             F.col("value").alias("record_value"))


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
               options: dict | None = None) -> DataFrame:
    """Subscribe to one topic as a stream of topic records.

    Without saved progress a reader starts at ``starting_offsets``: the
    aggregator follows the live topic (``latest``); the publisher reads all
    published surges (``earliest``).  Saved progress lives in the checkpoint.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return as_topic_records(reader.load())


def as_messages(df: DataFrame, key: str | None = "key", value: str = "value", topic: str | None = "topic") -> DataFrame:
    """Columns a Kafka sink takes: optional ``topic`` and ``key``, and ``value``."""
    columns = []
    if topic and topic in df.columns:
        columns.append(F.col(topic).cast("string").alias("topic"))
    if key and key in df.columns:
        columns.append(F.col(key).cast("string").alias("key"))
    columns.append(F.col(value).cast("string").alias("value"))
    return df.select(*columns)


def sink_options(servers: str, topic: str | None = None, linger_ms: int | None = None, options: dict | None = None) -> dict[str, str]:
    """Options of a Kafka sink.

    Leave ``topic`` unset when rows carry their own ``topic`` column (fan-out):
    the option would override the column.
    """
    named = {"kafka.bootstrap.servers": servers, "topic": topic, "kafka.linger.ms": None if linger_ms is None else str(linger_ms)}
    return {name: value for name, value in named.items() if value is not None} | (options or {})


def kafka_writer(df: DataFrame, servers: str, topic: str | None = None, linger_ms: int | None = None,
                 options: dict | None = None) -> DataStreamWriter:
    """A Kafka stream writer for messages; see ``sink_options``."""
    return as_messages(df).writeStream.format("kafka").options(**sink_options(servers, topic, linger_ms, options))
