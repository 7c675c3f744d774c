"""Broadcast of published surges: publisher, cluster relays, subscribers, webhook.

* The publisher reads the surge messages from the earliest record and copies
  each one, without its key, to every cluster topic.
* A cluster relay copies each cluster message unchanged to the cluster's
  subscriber topics.
* A subscriber renders each message of its feed as a printed line.
* The webhook subscriber wraps each message as ``{"data": ...}`` and posts it;
  only status 200 counts as delivered and nothing is retried.

Feeds are folders partitioned by ``topic``; read progress lives in each
query's checkpoint, so a restarted job continues where it stopped.
"""

from __future__ import annotations

import json
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surgeline.config import ship_with_tasks
from surgeline.functions.codec import decode_result_struct, subscriber_line, webhook_envelope
from surgeline.operators.fanout import fan_out_clusters, fan_out_subscribers
from surgeline.streaming import runner

ship_with_tasks(sys.modules[__name__])

MESSAGE_SCHEMA = "key string, value string"
CLUSTER_FEED_SCHEMA = "value string, cluster_id int, topic string"
SUBSCRIBER_FEED_SCHEMA = "value string, subscriber_id int, topic string"
DELIVERY_SCHEMA = "data string, envelope string, status int, delivered boolean, error string"


def read_messages(spark: SparkSession, path: str, schema: str = MESSAGE_SCHEMA) -> DataFrame:
    """A message folder as a stream, from its earliest file."""
    return spark.readStream.schema(schema).parquet(path)


def start_publisher(results: DataFrame, routes: DataFrame, cluster_feeds: str, checkpoint: str,
                    trigger: str | None = None) -> StreamingQuery:
    """Copy every surge message to each cluster topic, without its key."""
    copies = fan_out_clusters(results.select("key", "value"), routes)
    writer = copies.writeStream.format("parquet").partitionBy("topic").option("path", cluster_feeds)
    return runner.start(writer, checkpoint, trigger)


def start_relay(cluster_messages: DataFrame, routes: DataFrame, subscriber_feeds: str, checkpoint: str,
                trigger: str | None = None) -> StreamingQuery:
    """Copy each cluster message unchanged to that cluster's subscriber topics."""
    copies = fan_out_subscribers(cluster_messages.select("value", "cluster_id", "topic"), routes)
    writer = (copies.select("value", "subscriber_id", "topic").writeStream.format("parquet")
              .partitionBy("topic").option("path", subscriber_feeds))
    return runner.start(writer, checkpoint, trigger)


def subscriber_lines(feed: DataFrame) -> DataFrame:
    """Lines printed by subscribers: ``Subscriber {s} received message: {value}``."""
    return feed.select("topic", "value", subscriber_line().alias("line"))


def print_lines(batch: DataFrame) -> None:
    """Print a batch's ``line`` column, one partition at a time."""
    for row in batch.select("line").toLocalIterator():
        print(row.line)


def start_subscriber(feed: DataFrame, printed: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Print every message of one feed as a line, and keep the printed lines as text files.

    Each micro-batch keeps its lines in a folder of its own, so that a retried
    batch replaces them.
    """
    spark = feed.sparkSession
    spark.createDataFrame([], "line string").write.mode("overwrite").text(f"{printed}/batch=-1")  # readable before the first message

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        print_lines(batch)
        batch.write.mode("overwrite").text(f"{printed}/batch={batch_id}")
        batch.unpersist()

    return runner.start(subscriber_lines(feed).select("line").writeStream.foreachBatch(emit), checkpoint, trigger)


class HttpEndpoint:
    """POST a JSON body to a URL and return the HTTP status (no retry)."""

    def __init__(self, url: str, timeout: float = 5.0):
        self.url = url
        self.timeout = timeout

    def __call__(self, body: str) -> int:
        request = urllib.request.Request(self.url, data=body.encode("utf-8"), method="POST",
                                         headers={"Content-Type": "application/json"})
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return int(response.status)
        except urllib.error.HTTPError as failure:
            return int(failure.code)


def _deliver_batches(send: Callable[[str], int]):
    def deliver(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, errors = [], []
            for envelope in batch["envelope"]:
                try:
                    statuses.append(int(send(envelope)))
                    errors.append(None)
                except Exception as failure:  # a failed call is a failed delivery, not a crash
                    statuses.append(None)
                    errors.append(f"{type(failure).__name__}: {failure}")
            status = pd.array(statuses, dtype="Int32")
            yield pd.DataFrame({"data": batch["data"], "envelope": batch["envelope"], "status": status,
                                "delivered": (status == 200).fillna(False).astype(bool),
                                "error": errors})
    return deliver


def deliver_webhook(messages: DataFrame, send: Callable[[str], int]) -> DataFrame:
    """Post each message's envelope with ``send``; one status row per message.

    Executors send in Arrow batches.  Status 200 is success, anything else (or
    an exception, recorded in ``error``) a failure; nothing is retried.
    """
    envelopes = webhook_envelope(messages.select("value"))
    return envelopes.mapInPandas(_deliver_batches(send), DELIVERY_SCHEMA)


def start_webhook_subscriber(feed: DataFrame, send: Callable[[str], int], statuses: str, checkpoint: str,
                             trigger: str | None = None) -> StreamingQuery:
    """Deliver every message of one feed and keep the delivery statuses.

    Each micro-batch writes its statuses to its own folder, so a retried
    batch replaces its record instead of adding a second one.
    """
    def emit(batch: DataFrame, batch_id: int) -> None:
        deliver_webhook(batch, send).write.mode("overwrite").parquet(f"{statuses}/batch={batch_id}")

    writer = feed.select("value").writeStream.foreachBatch(emit)
    return runner.start(writer, checkpoint, trigger)


def with_result_fields(feed: DataFrame) -> DataFrame:
    """Add the decoded ``emoji_type, count, window_start, window_end`` of each message."""
    parsed = decode_result_struct("value")
    return feed.select("*", *[parsed[f].alias(f) for f in ("emoji_type", "count", "window_start", "window_end")])


def envelope_text(data: str) -> str:
    """The envelope a subscriber posts for one message text."""
    return json.dumps({"data": data}, separators=(",", ":"), ensure_ascii=False)


def read_subscriber_feeds(spark: SparkSession, folder: str, clusters: list[int]) -> DataFrame:
    """All subscriber feeds written by the per-cluster relays (batch)."""
    parts = [spark.read.schema(SUBSCRIBER_FEED_SCHEMA).parquet(f"{folder}/cluster_id={c}")
             .withColumn("cluster_id", F.lit(c).cast("int")) for c in clusters]
    feeds = parts[0]
    for part in parts[1:]:
        feeds = feeds.unionByName(part)
    return feeds


def run_broadcast(spark: SparkSession, results: str, routes: DataFrame, work: str,
                  trigger: str | None = None, print_feeds: bool = True) -> dict:
    """Run the publisher, one relay per cluster and, optionally, one printer per subscriber.

    Each relay reads only its cluster's feed (a pruned partition of the
    cluster folder) and writes its own subscriber folder; the routing table
    is configuration, so listing its clusters and subscribers on the driver
    only decides which queries to start.
    """
    paths = {"clusters": f"{work}/cluster_feeds", "subscribers": f"{work}/subscriber_feeds",
             "printed": f"{work}/printed", "webhook": f"{work}/webhook", "checkpoints": f"{work}/checkpoints"}
    publisher = start_publisher(read_messages(spark, results), routes, paths["clusters"],
                                f"{paths['checkpoints']}/publisher", trigger)
    _finish(publisher, trigger)
    clusters = sorted({(r.cluster_id, r.cluster_topic) for r in
                       routes.select("cluster_id", "cluster_topic").distinct().toLocalIterator()})
    relays = []
    for cluster_id, cluster_topic in clusters:
        feed = read_messages(spark, paths["clusters"], CLUSTER_FEED_SCHEMA).where(
            F.col("topic") == F.lit(cluster_topic))
        relays.append(start_relay(feed, routes.where(F.col("cluster_id") == F.lit(cluster_id)),
                                  f"{paths['subscribers']}/cluster_id={cluster_id}",
                                  f"{paths['checkpoints']}/relay-{cluster_id}", trigger))
    for relay in relays:
        _finish(relay, trigger)
    paths["cluster_ids"] = [c for c, _ in clusters]
    if print_feeds:
        subscribers = sorted({(r.cluster_id, r.subscriber_topic) for r in
                              routes.select("cluster_id", "subscriber_topic").distinct().toLocalIterator()})
        printers = []
        for cluster_id, topic in subscribers:
            feed = read_messages(spark, f"{paths['subscribers']}/cluster_id={cluster_id}",
                                 SUBSCRIBER_FEED_SCHEMA).where(F.col("topic") == F.lit(topic))
            printers.append(start_subscriber(feed, f"{paths['printed']}/topic={topic}",
                                             f"{paths['checkpoints']}/print-{topic}", trigger))
        for printer in printers:
            _finish(printer, trigger)
        paths["printed_topics"] = [topic for _, topic in subscribers]
    return paths


def _finish(query: StreamingQuery, trigger: str | None) -> None:
    if trigger is None:
        runner.await_done(query)
    else:
        query.processAllAvailable()
        query.stop()
