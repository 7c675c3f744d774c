"""Named topics that link the jobs of a service: on a Kafka cluster, or in files without one.

A message has ``topic, key, value``, all text; each row of a written stream
names its own topic, so one query can serve many topics.  Both kinds of topics
have the same two methods:

* ``writer(messages, job)``: a stream writer for the messages of one job;
* ``read(job, topics)``: the messages of some of that job's topics as a stream,
  from the earliest on; a reader's checkpoint keeps how far it has read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from surgeline.sources.kafka import INGEST_LINGER_MS, as_messages, kafka_writer

MESSAGE_COLUMNS = "key string, value string, topic string"


class FileTopics:
    """Topics as folders of Parquet files.

    A folder's log tells readers which files are committed, and only one query
    can keep it.  So every writing job has a folder of its own, divided by
    topic; reading some topics skips the files of the others.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def writer(self, messages: DataFrame, job: str) -> DataStreamWriter:
        return as_messages(messages).writeStream.format("parquet").partitionBy("topic").option("path", f"{self.folder}/{job}")

    def read(self, job: str, topics: list[str]) -> DataFrame:
        return self.spark.readStream.schema(MESSAGE_COLUMNS).parquet(f"{self.folder}/{job}").where(F.col("topic").isin(topics))

    def written(self, job: str) -> DataFrame:
        """All messages that a job has written so far, as a batch."""
        return self.spark.read.schema(MESSAGE_COLUMNS).parquet(f"{self.folder}/{job}")


class KafkaTopics:
    """Topics of a Kafka cluster; needs Spark's Kafka connector on the classpath.

    ``options`` are given to readers and writers alike, such as security
    settings.  Kafka keeps every message at least once: after a failure the last
    batch can be written again.
    """

    def __init__(self, spark: SparkSession, servers: str, options: dict[str, str] | None = None, linger_ms: int = INGEST_LINGER_MS):
        self.spark, self.servers, self.options, self.linger_ms = spark, servers, options or {}, linger_ms

    def writer(self, messages: DataFrame, job: str) -> DataStreamWriter:
        return kafka_writer(messages, self.servers, linger_ms=self.linger_ms, options=self.options)

    def read_options(self, topics: list[str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "subscribe": ",".join(topics), "startingOffsets": "earliest"} | self.options

    def read(self, job: str, topics: list[str]) -> DataFrame:
        rows = self.spark.readStream.format("kafka").options(**self.read_options(topics)).load()
        return rows.select(F.col("key").cast("string"), F.col("value").cast("string"), "topic")
