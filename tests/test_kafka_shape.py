import pytest
from pyspark.errors import AnalysisException

from surgeline.sources.kafka import as_messages, as_topic_records, read_topic
from surgeline.sources.tables import timed_topic


def test_kafka_rows_become_topic_records(spark):
    rows = [("emoji_topic", 3, 17, None, None, bytearray(b'{"user_id":"u","emoji_type":"happy","timestamp":1704067201.5}'))]
    kafka = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, "
                                        "key binary, value binary")
    records = as_topic_records(kafka)
    assert records.columns == ["topic_partition", "record_offset", "broker_time", "record_key", "record_value"]
    timed = timed_topic(records).first()
    assert (timed.emoji_type, int(timed.event_time.timestamp())) == ("happy", 1704067201)


def test_messages_keep_topic_key_value(spark):
    df = spark.createDataFrame([("t1", "happy", "{}", 1)], "topic string, key string, value string, extra int")
    assert as_messages(df).columns == ["topic", "key", "value"]
    assert as_messages(df.drop("key")).columns == ["topic", "value"]


def test_reading_kafka_needs_the_connector(spark):
    try:
        read_topic(spark, "localhost:9092", "emoji_topic")
    except AnalysisException as missing:
        assert "kafka" in str(missing).lower()
    else:
        pytest.skip("a Kafka connector is on the classpath")
