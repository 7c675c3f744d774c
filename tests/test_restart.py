"""Stopping and restarting jobs on their checkpoints, over made-up deliveries."""

import json

from pyspark.sql import functions as F

from surgeline.functions.codec import decode_events
from surgeline.streaming import aggregator

T = 1704067200
REQUEST_SCHEMA = "request_id long, received_at timestamp, body string"


def _requests(spark, rows):
    # Made-up posted bodies, including junk and an unregistered user.
    return spark.createDataFrame(rows, "request_id long, sec long, body string") \
        .select("request_id", F.timestamp_seconds("sec").alias("received_at"), "body")


def _body(user, glyph, second):
    return json.dumps({"user_id": user, "emoji_type": glyph, "timestamp": T + second})


def test_aggregator_restart_publishes_each_surge_once(spark, scratch):
    settings = aggregator.SurgeSettings(threshold=2)
    # After delivery one the watermark is 10 - 2 = 8, so delivery two's a@1
    # (window [0, 2)) is late and dropped, while b@9 (window [8, 10)) counts.
    rows = [[("a", 0), ("a", 1), ("a", 1), ("c", 10)], [("a", 1), ("b", 9), ("b", 9), ("b", 8)]]
    source = f"{scratch}/topic"
    schema = "topic_partition int, record_offset long, broker_time timestamp, record_key binary, record_value binary"
    offset = 0
    for step, delivery in enumerate(rows):
        records = []
        for category, second in delivery:
            value = json.dumps({"user_id": "u", "emoji_type": category, "timestamp": T + second}).encode()
            records.append((0, offset, T + second, None, bytearray(value)))
            offset += 1
        spark.createDataFrame(records, "topic_partition int, record_offset long, sec long, record_key binary, "
                                       "record_value binary") \
            .select("topic_partition", "record_offset", F.timestamp_seconds("sec").alias("broker_time"),
                    "record_key", "record_value").coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).parquet(source)
        paths = aggregator.run_aggregator(spark, stream, f"{scratch}/aggregator", settings=settings, trigger=None,
                                          running_view=False, close_at_end=step == len(rows) - 1)
    published = [json.loads(r.value) for r in spark.read.parquet(paths["results"]).collect()]
    got = sorted((m["emoji_type"], m["window_start"], m["count"]) for m in published)
    assert got == [("a", "2024-01-01T00:00:00.000Z", 3), ("b", "2024-01-01T00:00:08.000Z", 3)]
