"""The continuously running service and its topics, over made-up requests."""

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from surgeline.operators.admission import admit_users
from surgeline.sources.feeds import read_audit_log
from surgeline.sources.kafka import sink_options
from surgeline.sources.topics import FileTopics, KafkaTopics
from surgeline.streaming.aggregator import SurgeSettings
from surgeline.streaming.service import EVENT_TOPIC, RESULT_TOPIC, LiveService

T = 1704067200
REQUESTS = "request_id long, received_at timestamp, body string"


@pytest.fixture(scope="module")
def lookups(spark):
    users = spark.createDataFrame([("u1",), ("u2",), ("u1",)], "user_id string")
    categories = spark.createDataFrame([("😄", "happy"), ("👎", "negative")], "glyph string, category string")
    routes = spark.createDataFrame([(c, f"cluster{c}", s, f"cluster{c}_subscriber{s}", (c, s) == (3, 3)) for c in (1, 2, 3) for s in (1, 2, 3)],
                                   "cluster_id int, cluster_topic string, subscriber_id int, subscriber_topic string, calls_webhook boolean")
    return users, categories, routes


def _post(spark, folder, first, reactions):
    # Made-up posted bodies, one file for each call.
    rows = [(first + i, json.dumps({"user_id": user, "emoji_type": glyph, "timestamp": T + second})) for i, (user, glyph, second) in enumerate(reactions)]
    spark.createDataFrame(rows, "request_id long, body string").selectExpr("request_id", "timestamp '2024-01-01' AS received_at", "body") \
        .coalesce(1).write.mode("append").parquet(folder)


def always_ok(body: str) -> int:
    return 200


def _surges(topics, job):
    return sorted((row.topic, json.loads(row.value)["emoji_type"], json.loads(row.value)["count"]) for row in topics.written(job).collect())


def test_service_takes_up_later_input_and_resumes(spark, scratch, lookups, capfd):
    topics, source = FileTopics(spark, f"{scratch}/topics"), f"{scratch}/requests"

    def service():
        return LiveService(spark, topics, spark.readStream.schema(REQUESTS).parquet(source), *lookups, f"{scratch}/work", always_ok,
                           SurgeSettings(threshold=2), trigger="100 milliseconds").start()

    _post(spark, source, 0, [("u1", "😄", 0), ("u1", "😄", 1), ("u2", "😄", 1), ("nobody", "😄", 1), ("u1", "👎", 9)])
    running = service()
    try:
        running.settle()  # the first window is closed by the reaction at 9 s
        assert _surges(topics, "aggregator") == [(RESULT_TOPIC, "happy", 3)]
        _post(spark, source, 10, [("u2", "👎", 8), ("u2", "👎", 9)])
        running.settle()
        assert topics.written("ingest").count() == 6
    finally:
        running.stop()
    _post(spark, source, 20, [("u1", "👎", 8)])
    running = service()
    try:
        running.close_windows()
    finally:
        running.stop()
    assert _surges(topics, "aggregator") == [(RESULT_TOPIC, "happy", 3), (RESULT_TOPIC, "negative", 4)]
    assert len(_surges(topics, "publisher")) == 2 * 3 and len(_surges(topics, "relay")) == 2 * 9
    assert {row.key for row in topics.written("relay").collect()} == {None}
    assert {row.key for row in topics.written("aggregator").collect()} == {"happy", "negative"}
    assert read_audit_log(spark, f"{scratch}/work/audit").count() == 7
    assert spark.read.parquet(f"{scratch}/work/webhook").where("delivered").count() == 2
    printed = [line for line in capfd.readouterr().out.splitlines() if line.startswith("Subscriber 2 received message: {")]
    assert len(printed) == 2 * 3


def test_service_reports_the_job_that_failed(spark, scratch, lookups):
    topics, source = FileTopics(spark, f"{scratch}/topics"), f"{scratch}/requests"
    _post(spark, source, 0, [("u1", "😄", 0)])
    broken = F.raise_error(F.lit("made up for the test")).cast("string")
    requests = spark.readStream.schema(REQUESTS).parquet(source).withColumn("body", broken)
    running = LiveService(spark, topics, requests, *lookups, f"{scratch}/work", trigger="100 milliseconds").start()
    with pytest.raises(RuntimeError, match="ingest failed"):
        running.run(poll=0.1)
    assert not any(query.isActive for query in running.queries.values())


class RecordedTopics(FileTopics):
    """File topics that note what each job would hand to any transport."""

    def __init__(self, spark, folder):
        super().__init__(spark, folder)
        self.handed, self.subscribed = {}, {}

    def writer(self, messages, job):
        self.handed[job] = sorted(messages.columns)
        return super().writer(messages, job)

    def read(self, job, topics):
        self.subscribed.setdefault(job, []).append(topics)
        return super().read(job, topics)


def test_each_job_names_its_topics(spark, scratch, lookups):
    topics, source = RecordedTopics(spark, f"{scratch}/topics"), f"{scratch}/requests"
    _post(spark, source, 0, [("u1", "😄", 0)])
    running = LiveService(spark, topics, spark.readStream.schema(REQUESTS).parquet(source), *lookups, f"{scratch}/work", always_ok).start()
    running.stop()
    assert {job: {"topic", "value"} <= set(columns) for job, columns in topics.handed.items()} == dict.fromkeys(["ingest", "aggregator", "publisher", "relay"], True)
    assert topics.subscribed["ingest"] == [[EVENT_TOPIC], [EVENT_TOPIC]] and topics.subscribed["aggregator"] == [[RESULT_TOPIC]]
    assert topics.subscribed["publisher"] == [["cluster1", "cluster2", "cluster3"]]
    assert [len(names) for names in topics.subscribed["relay"]] == [9, 1]


def test_kafka_options_leave_the_topic_to_the_rows(spark, scratch):
    kafka = KafkaTopics(spark, "broker:9092", {"kafka.security.protocol": "SSL"})
    assert kafka.read_options(["a", "b"]) == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "a,b", "startingOffsets": "earliest", "kafka.security.protocol": "SSL"}
    assert sink_options("broker:9092", linger_ms=500) == {"kafka.bootstrap.servers": "broker:9092", "kafka.linger.ms": "500"}
    stream = spark.readStream.format("rate").load().selectExpr("'t' AS topic", "'v' AS value")
    writer = kafka.writer(stream, "relay").option("checkpointLocation", scratch)
    try:
        writer.start().stop()
    except AnalysisException as missing:
        assert "kafka" in str(missing).lower()
    else:
        pytest.skip("a Kafka connector is on the classpath")


def test_a_hot_user_is_spread_over_tasks(spark, lookups):
    users = lookups[0]
    events = spark.range(4000).selectExpr("id AS request_id", "IF(id % 4 = 0, 'u2', IF(id % 4 = 1, 'nobody', 'u1')) AS user_id").unionByName(
        spark.createDataFrame([(-1, None)], "request_id long, user_id string"))
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    before = {name: spark.conf.get(name) for name in names}
    try:
        spark.conf.set(names[0], "-1")
        spark.conf.set(names[1], "false")  # streams are planned without it
        plain = admit_users(events, users).where("user_id = 'u1'").groupBy(F.spark_partition_id()).count().count()
        admitted = admit_users(events, users, spread=8)
        tasks = admitted.where("user_id = 'u1'").groupBy(F.spark_partition_id()).count().count()
        assert plain == 1 and tasks >= 4
        assert admitted.columns == events.columns
        assert sorted(admitted.collect()) == sorted(admit_users(events, users).collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
