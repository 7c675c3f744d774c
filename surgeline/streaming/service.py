"""The whole reaction service: jobs that run until they are stopped, linked by topics.

    posted reactions -> ingest -> emoji_topic -> aggregator -> main_publisher_topic
      -> publisher -> a topic for each cluster -> relay -> a topic for each subscriber
      -> subscribers print; the webhook subscriber posts

The audit log is a reader of ``emoji_topic`` too.  Every job is one streaming
query with a checkpoint of its own.  It takes up what arrives while it runs,
and after a stop it goes on where it was.  Between file topics nothing is lost
or repeated.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surgeline.config import PUBLISH_TRIGGER
from surgeline.functions.codec import decode_events, encode_events, encode_results, subscriber_line
from surgeline.functions.event_time import parse_event_time
from surgeline.operators.fanout import fan_out_clusters
from surgeline.sources.topics import FileTopics, KafkaTopics
from surgeline.streaming import runner
from surgeline.streaming.aggregator import SurgeSettings, surge_stream
from surgeline.streaming.broadcast import print_lines, start_webhook_subscriber
from surgeline.streaming.ingest import accepted_events, start_audit_log

EVENT_TOPIC = "emoji_topic"
RESULT_TOPIC = "main_publisher_topic"


class LiveService:
    """All jobs of the service over one stream of requests.

    ``topics`` says where the jobs' topics are.  ``work`` holds checkpoints, the
    audit log and webhook statuses; starting again with the same ``work`` and
    topics resumes every job.  ``send`` posts an envelope and returns the HTTP
    status; without it no webhook is called.  ``routes`` is configuration of a
    few rows and decides which topics are subscribed to.
    """

    def __init__(self, spark: SparkSession, topics: FileTopics | KafkaTopics, requests: DataFrame, users: DataFrame, categories: DataFrame,
                 routes: DataFrame, work: str, send: Callable[[str], int] | None = None, settings: SurgeSettings = SurgeSettings(),
                 trigger: str = PUBLISH_TRIGGER):
        self.spark, self.topics, self.requests, self.users, self.categories = spark, topics, requests, users, categories
        self.routes, self.work, self.send, self.settings, self.trigger = routes, work, send, settings, trigger
        self.queries: dict[str, StreamingQuery] = {}

    def _named(self, column: str, rows: DataFrame | None = None) -> list[str]:
        return sorted(row[0] for row in (rows or self.routes).select(column).distinct().toLocalIterator())

    def _write(self, job: str, messages: DataFrame) -> StreamingQuery:
        return runner.start(self.topics.writer(messages, job), self._progress(job), self.trigger)

    def _progress(self, job: str) -> str:
        return f"{self.work}/checkpoints/{job}"

    def _ingest(self) -> StreamingQuery:
        accepted = accepted_events(self.requests, self.users, self.categories)
        return self._write("ingest", encode_events(accepted).select("value", F.lit(EVENT_TOPIC).alias("topic")))

    def _audit(self) -> StreamingQuery:
        events = decode_events(self.topics.read("ingest", [EVENT_TOPIC]))
        return start_audit_log(events, f"{self.work}/audit", self._progress("audit"), self.trigger)

    def _aggregator(self) -> StreamingQuery:
        runner.open_control(self.spark, f"{self.work}/control")
        events = decode_events(self.topics.read("ingest", [EVENT_TOPIC]))
        timed = events.withColumn("event_time", parse_event_time("timestamp", self.settings.accept_iso))
        surges = surge_stream(timed, runner.control_stream(self.spark, f"{self.work}/control"), self.settings)
        return self._write("aggregator", encode_results(surges).withColumn("topic", F.lit(RESULT_TOPIC)))

    def _publisher(self) -> StreamingQuery:
        results = self.topics.read("aggregator", [RESULT_TOPIC]).select("value")
        return self._write("publisher", fan_out_clusters(results, self.routes))

    def _relay(self) -> StreamingQuery:
        copies = self.topics.read("publisher", self._named("cluster_topic")).withColumnRenamed("topic", "cluster_topic")
        feeds = self.routes.select("cluster_topic", F.col("subscriber_topic").alias("topic")).distinct()
        return self._write("relay", copies.join(feeds, "cluster_topic").select("topic", "value"))

    def _subscribers(self) -> StreamingQuery:
        names = self.routes.select(F.col("subscriber_topic").alias("topic"), "subscriber_id").distinct()
        lines = self.topics.read("relay", self._named("subscriber_topic")).join(names, "topic").select(subscriber_line().alias("line"))
        return runner.start(lines.writeStream.foreachBatch(lambda batch, _: print_lines(batch)), self._progress("subscribers"), self.trigger)

    def _webhook(self) -> StreamingQuery:
        feed = self.topics.read("relay", self._named("subscriber_topic", self.routes.where("calls_webhook")))
        return start_webhook_subscriber(feed, self.send, f"{self.work}/webhook", self._progress("webhook"), self.trigger)

    def start(self) -> LiveService:
        """Start all jobs, writers before their readers."""
        jobs = [self._ingest, self._audit, self._aggregator, self._publisher, self._relay, self._subscribers] + [self._webhook] * (self.send is not None)
        for job in jobs:
            self.queries[job.__name__[1:]] = job()
        return self

    def settle(self) -> None:
        """Wait until every job has taken up all that has arrived so far."""
        for query in self.queries.values():
            query.processAllAvailable()

    def close_windows(self) -> None:
        """End the stream of reactions: publish the windows that are still open, and deliver them.

        Reactions that arrive later are late for every window.
        """
        self.settle()
        runner.write_end_marker(self.spark, f"{self.work}/control")
        runner.pass_end_marker(self.queries["aggregator"])
        self.settle()

    def stop(self) -> None:
        """Stop all jobs; starting again resumes them."""
        for query in self.queries.values():
            query.stop()

    def run(self, poll: float = 1.0) -> None:
        """Keep the service up until a job ends; then stop the others and raise that job's failure."""
        while all(query.isActive for query in self.queries.values()):
            time.sleep(poll)
        self.stop()
        for name, query in self.queries.items():
            if query.exception() is not None:
                raise RuntimeError(f"{name} failed: {query.exception()}")
