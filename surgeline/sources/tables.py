"""The pipeline's tables, read as batches or as streams.

A folder holds one Parquet dataset per table, named ``<table>.parquet`` (a
single file or a folder of part files):

* ``ingest_requests``  - request_id, received_at, body (posted HTTP bodies)
* ``event_topic``      - topic_partition, record_offset, broker_time,
                         record_key, record_value (the classified event topic)
* ``registered_users`` - user_id, password, registered_at
* ``emoji_categories`` - glyph, category
* ``fanout_routes``    - cluster_id, cluster_topic, subscriber_id,
                         subscriber_topic, calls_webhook
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.functions.codec import decode_events, readable_text
from surgeline.functions.event_time import parse_event_time




def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, partitions: int | None = None) -> DataFrame:
    """Batch read of one table.

    ``partitions`` deals the rows out anew before they are decoded, which pays
    for a table in one small file and costs a shuffle for any other.
    """
    table = spark.read.parquet(table_path(folder, name))
    return table.repartition(partitions) if partitions else table


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None,
                 partitions: int | None = None) -> DataFrame:
    """Read one table as a file stream; every existing file is new data.

    A table stored as a single file is streamed from its folder with a file
    name filter, since a file stream needs a folder.  ``partitions`` works as
    in ``read_table``, for every micro-batch.
    """
    path = table_path(folder, name)
    batch = spark.read.parquet(path)
    one = batch.select("_metadata.file_path").head()
    single_file = one is not None and one[0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(batch.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if single_file:
        stream = reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    else:
        stream = reader.parquet(path)
    return stream.repartition(partitions) if partitions else stream


def stream_folder(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder of Parquet files (a staged delivery or a sink) as a stream."""
    return spark.readStream.schema(schema).parquet(path)


def topic_records(topic: DataFrame) -> DataFrame:
    """Topic records with the value as text: ``topic_partition, record_offset, value``.

    The key and broker time are not used; invalid UTF-8 is replaced.
    """
    return topic.select("topic_partition", "record_offset", readable_text("record_value").alias("value"))


def decoded_topic(topic: DataFrame, keep: tuple[str, ...] = ("topic_partition", "record_offset")) -> DataFrame:
    """Topic records decoded to ``user_id, emoji_type, timestamp`` text.

    A null value, bytes that are not UTF-8 and anything but a JSON object
    give null fields.
    """
    return decode_events(topic, value="record_value", keep=keep)


def timed_topic(topic: DataFrame, keep: tuple[str, ...] = (), accept_iso: bool = True) -> DataFrame:
    """Decoded topic records with ``event_time``; the category is used as given."""
    decoded = decoded_topic(topic, keep=keep)
    return decoded.withColumn("event_time", parse_event_time("timestamp", accept_iso))


def posted_events(requests: DataFrame, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Posted bodies decoded to ``user_id, emoji_type, timestamp`` text."""
    return decode_events(requests, value="body", keep=keep)
