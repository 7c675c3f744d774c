"""Upkeep jobs of the event stream, over made-up deliveries and against reference SQL."""

import json

import pytest
from pyspark.sql import functions as F

from surgeline.operators.windows import ingest_rate
from surgeline.plans.upkeep import erase_unregistered

T = 1704067200
TOPIC = "topic_partition int, record_offset long, broker_time timestamp, record_key binary, record_value binary"


def _deliver(spark, folder, first, events):
    """Append records; an event is (category, event second, broker second), or a value given as text."""
    rows = []
    for at, (category, second, broker) in enumerate(events):
        value = category if second is None else json.dumps({"user_id": "u", "emoji_type": category, "timestamp": T + second})
        rows.append((0, first + at, T + broker, None, bytearray(value, "utf-8")))
    spark.createDataFrame(rows, TOPIC.replace("broker_time timestamp", "broker long")).select(
        "topic_partition", "record_offset", F.timestamp_seconds("broker").alias("broker_time"), "record_key", "record_value").coalesce(1).write.mode("append").parquet(folder)


def test_erasing_ids_splits_a_busy_hour_and_user(spark, scratch):
    rows = [(i, 1, "left" if i % 10 else None if i % 20 else "here") for i in range(4000)] + [(4000, 2, "here"), (4001, 2, None), (4002, 3, "Here")]
    archive = spark.createDataFrame(rows, "record_offset long, event_hour long, user_id string")
    archive.repartition(8).write.partitionBy("event_hour").parquet(scratch)
    users = spark.createDataFrame([("here",), ("here",), ("other",)], "user_id string")
    # Sizes at which Spark shuffles and splits large tables, brought down to these few rows.
    large = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000"}
    before = {key: spark.conf.get(key, None) for key in large}
    try:
        for key, value in large.items():
            spark.conf.set(key, value)
        erased = erase_unregistered(spark.read.schema(archive.schema).parquet(scratch), users)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    got = {row.record_offset: (row.event_hour, row.user_id) for row in erased.collect()}
    assert got == {i: (hour, user if user == "here" else None) for i, hour, user in rows if hour != 2} and erased.count() == len(got)
    by_task = [row["count"] for row in erased.groupBy(F.input_file_name()).count().collect()]
    assert max(by_task) < 1500
