from datetime import datetime, timedelta, timezone

from surgeline.plans.topic import repeated_values

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
SCHEMA = "topic_partition int, record_offset long, broker_time timestamp, record_key binary, record_value binary"


def _write_topic(spark, folder, rows):
    records = [(p, o, START + timedelta(seconds=s), None, None if v is None else bytearray(v)) for p, o, s, v in rows]
    spark.createDataFrame(records, SCHEMA).write.parquet(f"{folder}/event_topic.parquet")


def test_copies_missing_places_and_empty_values(spark, scratch):
    # Made-up records, some of them deliberately without a place or a value.
    _write_topic(spark, scratch, [
        (0, 1, 5, b"again"), (0, 1, 5, b"again"), (1, 1, 9, b"again"), (0, 2, 7, b"again"),
        (0, 3, 1, b"one record, two rows"), (0, 3, 1, b"one record, two rows"), (0, 4, 1, b"once"),
        (2, None, 2, b"no offset"), (2, None, 2, b"no offset"), (0, 5, 3, b"no offset"),
        (3, None, 4, b"same place"), (3, None, 4, b"same place"),
        (None, 7, 1, b"no partition"), (None, 8, 2, b"no partition"),
        (0, 9, 1, None), (0, 10, 1, None), (0, 11, 1, b""), (0, 12, 2, b""), (0, 13, 1, b"\xff\x00"), (0, 14, 1, b"\xff\x00")])
    rows = repeated_values(spark, scratch).selectExpr(
        "record_value", "records", "unix_seconds(first_broker_time) AS first", "unix_seconds(last_broker_time) AS last").collect()
    start = int(START.timestamp())
    assert {bytes(r.record_value): (r.records, r.first - start, r["last"] - start) for r in rows} == {
        b"again": (3, 5, 9), b"no offset": (2, 2, 3), b"no partition": (2, 1, 2), b"": (2, 1, 2), b"\xff\x00": (2, 1, 1)}
    assert len(rows) == 5


def test_empty_topic(spark, scratch):
    _write_topic(spark, scratch, [])
    assert repeated_values(spark, scratch).collect() == []


def test_values_written_once_are_left_out_before_values_are_shuffled(spark, scratch):
    _write_topic(spark, scratch, [(0, 1, 1, b"again"), (0, 2, 1, b"again"), (0, 3, 1, b"once")])
    plan = repeated_values(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    below_first_shuffle = plan[plan.rindex("Exchange hashpartitioning(topic_partition"):]
    assert "LeftSemi" in below_first_shuffle
