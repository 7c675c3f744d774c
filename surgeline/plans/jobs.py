"""The pipeline's streaming jobs run over a folder of tables, outputs read back.

Each plan streams a table (every existing file is new data), runs the job to
the end of the data and returns what the job wrote.  Windowed jobs get an
end-of-stream marker so that the stream's end closes every window.  Outputs
and checkpoints live in a new folder under the session's shared folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.config import PUBLISH_TRIGGER, work_area
from surgeline.functions.codec import decode_events, decode_results, result_json
from surgeline.functions.event_time import parse_event_time
from surgeline.operators.fanout import fan_out_clusters, fan_out_subscribers
from surgeline.sources.feeds import read_audit_log
from surgeline.sources.tables import read_table, stream_folder, stream_table, timed_topic, topic_records
from surgeline.streaming import aggregator as agg
from surgeline.streaming import broadcast as bc
from surgeline.streaming import ingest, runner

RESULT_COLUMNS = ("emoji_type", "count", "window_start", "window_end")
# Sinks are read back with their schemas: a sink that emitted no rows holds
# only its commit log, from which no schema can be inferred.
VALUES_SCHEMA = "topic_partition int, record_offset bigint, value string"
VIEW_SCHEMA = "emoji_type string, count bigint, window_start timestamp, window_end timestamp, batch int"
EVENT_SINK_SCHEMA = "request_id bigint, value string"
FEED_SCHEMA = "value string, topic string"
SURGE_FEED_SCHEMA = "emoji_type string, window_start timestamp, value string, topic string"
COUNTS_SCHEMA = "emoji_type string, window_start timestamp, window_end timestamp, count bigint"
STATUS_SCHEMA = f"{bc.DELIVERY_SCHEMA}, topic string, batch int"


def _read_results(spark: SparkSession, folder: str) -> DataFrame:
    return decode_results(spark.read.schema(bc.MESSAGE_SCHEMA).parquet(folder)).select(*RESULT_COLUMNS)


def streamed_topic_values(spark: SparkSession, tables: str) -> DataFrame:
    """The topic read as a stream, each value cast to text, written and read back."""
    work = work_area(spark, "read-events")
    records = topic_records(stream_table(spark, tables, "event_topic"))
    writer = records.writeStream.format("parquet").option("path", f"{work}/values")
    runner.await_done(runner.start(writer, f"{work}/checkpoint"))
    return spark.read.schema(VALUES_SCHEMA).parquet(f"{work}/values")


def aggregator_surges(spark: SparkSession, tables: str, trigger: str | None = PUBLISH_TRIGGER) -> DataFrame:
    """The aggregator job (publisher and running view) on its 2-second trigger; published surges."""
    work = work_area(spark, "aggregator")
    paths = agg.run_aggregator(spark, stream_table(spark, tables, "event_topic"), work, trigger=trigger, decode_once=True)
    return _read_results(spark, paths["results"])


def appended_surges(spark: SparkSession, tables: str) -> DataFrame:
    """Append-mode surges: each published once, when the watermark passes its window end."""
    work = work_area(spark, "final-surges")
    paths = agg.run_aggregator(spark, stream_table(spark, tables, "event_topic"), work, trigger=None,
                               running_view=False)
    return _read_results(spark, paths["results"])


def published_results(spark: SparkSession, tables: str) -> DataFrame:
    """Surges published as keyed JSON on the 2-second trigger, read back from the sink."""
    work = work_area(spark, "write-results")
    paths = agg.run_aggregator(spark, stream_table(spark, tables, "event_topic"), work,
                               trigger=PUBLISH_TRIGGER, running_view=False)
    return _read_results(spark, paths["results"])


def _record_view(spark: SparkSession, tables: str) -> str:
    """Record the running view; the folder that holds it."""
    work = work_area(spark, "running-view")
    surges = agg.topic_surge_stream(stream_table(spark, tables, "event_topic"))
    runner.await_done(agg.start_running_view(surges, f"{work}/view", f"{work}/checkpoint", trigger=None))
    return f"{work}/view"


def _largest_printed(view: DataFrame) -> DataFrame:
    return view.groupBy("emoji_type", "window_start", "window_end").agg(F.max("count").alias("count"))


def running_surge_view(spark: SparkSession, tables: str) -> DataFrame:
    """Update-mode counts above the threshold, reduced to the largest per window and category."""
    view = spark.read.schema(VIEW_SCHEMA).parquet(_record_view(spark, tables))
    return _largest_printed(view).select("emoji_type", "window_start", "window_end", "count")


def _print_surges(spark: SparkSession, surges: DataFrame) -> tuple[int, int]:
    """Print a stream of surges with the console sink; the number of rows printed and the sum of their counts."""
    counted = surges.observe("printed", F.count(F.lit(1)).alias("rows"), F.sum("count").alias("total"))
    query = runner.await_done(agg.start_console(counted, work_area(spark, "console"), trigger=None))
    printed = [progress.observedMetrics["printed"] for progress in query.recentProgress if "printed" in progress.observedMetrics]
    return sum(batch.rows for batch in printed), sum(batch.total or 0 for batch in printed)


def console_surge_view(spark: SparkSession, tables: str) -> DataFrame:
    """Record the running view and print it, untruncated; the view reduced to the largest count printed.

    The console streams from the recorded view, so the topic is decoded and
    counted once and the result holds exactly what was printed.
    """
    view = _record_view(spark, tables)
    _print_surges(spark, spark.readStream.schema(VIEW_SCHEMA).parquet(view))
    return _largest_printed(spark.read.schema(VIEW_SCHEMA).parquet(view)).select(*RESULT_COLUMNS)


def console_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Print the running view, untruncated; report rows printed and their count total."""
    surges = agg.topic_surge_stream(stream_table(spark, tables, "event_topic"))
    return spark.createDataFrame([_print_surges(spark, surges)], "rows long, total long")


def _publish(spark: SparkSession, tables: str, work: str) -> dict:
    return agg.run_aggregator(spark, stream_table(spark, tables, "event_topic"), f"{work}/aggregator",
                              trigger=None, running_view=False)


def earliest_results(spark: SparkSession, tables: str) -> DataFrame:
    """Read published surge messages from the earliest record, then again from saved progress.

    The second read resumes from the first read's checkpoint and finds
    nothing new, so every message appears once.
    """
    work = work_area(spark, "read-results")
    results = _publish(spark, tables, work)["results"]
    for attempt in ("first", "second"):
        reader = bc.read_messages(spark, results).writeStream.format("parquet") \
            .option("path", f"{work}/received-{attempt}")
        runner.await_done(runner.start(reader, f"{work}/reader-checkpoint"))
    received = spark.read.schema(bc.MESSAGE_SCHEMA)
    return received.parquet(f"{work}/received-first").unionByName(
        received.parquet(f"{work}/received-second")).select("key", "value")


def _broadcast(spark: SparkSession, tables: str, print_feeds: bool = False) -> tuple[dict, DataFrame]:
    work = work_area(spark, "broadcast")
    results = _publish(spark, tables, work)["results"]
    routes = read_table(spark, tables, "fanout_routes")
    return bc.run_broadcast(spark, results, routes, f"{work}/broadcast", print_feeds=print_feeds), routes


def cluster_publication(spark: SparkSession, tables: str) -> DataFrame:
    """The publisher job: every published surge copied to each cluster topic."""
    paths, _ = _broadcast(spark, tables)
    feeds = bc.with_result_fields(spark.read.schema(bc.CLUSTER_FEED_SCHEMA).parquet(paths["clusters"]))
    return feeds.select(F.col("topic").alias("cluster_topic"), "emoji_type", "window_start", "value")


def subscriber_relay(spark: SparkSession, tables: str) -> DataFrame:
    """The relay jobs: each cluster message copied to its three subscriber topics."""
    paths, _ = _broadcast(spark, tables)
    feeds = bc.with_result_fields(bc.read_subscriber_feeds(spark, paths["subscribers"], paths["cluster_ids"]))
    return feeds.select(F.col("topic").alias("subscriber_topic"), "cluster_id", "subscriber_id",
                        "emoji_type", "window_start", "value")


def printed_feeds(spark: SparkSession, tables: str) -> DataFrame:
    """The nine subscribers' printed lines, one stream per subscriber feed."""
    paths, _ = _broadcast(spark, tables, print_feeds=True)
    parts = [spark.read.text(f"{paths['printed']}/topic={topic}").select(
        F.col("value").alias("line"), F.lit(topic).alias("topic")) for topic in paths["printed_topics"]]
    lines = parts[0]
    for part in parts[1:]:
        lines = lines.unionByName(part)
    message = F.regexp_extract("line", r"(?s)^Subscriber [0-9]+ received message: (.*)$", 1)
    parsed = bc.with_result_fields(lines.withColumn("value", message))
    return parsed.select(F.col("topic").alias("subscriber_topic"), "emoji_type", "window_start", "line")


def partitioned_feeds(spark: SparkSession, tables: str) -> DataFrame:
    """Stream surges straight into one folder partitioned by subscriber topic; read it back."""
    work = work_area(spark, "fan-out-feeds")
    routes = read_table(spark, tables, "fanout_routes")
    runner.open_control(spark, f"{work}/control")
    surges = agg.topic_surge_stream(stream_table(spark, tables, "event_topic"),
                                    runner.control_stream(spark, f"{work}/control"))
    messages = surges.select("emoji_type", "window_start", result_json().alias("value"))
    copies = fan_out_subscribers(fan_out_clusters(messages, routes), routes)
    writer = (copies.select("topic", "emoji_type", "window_start", "value").writeStream
              .outputMode("append").format("parquet").partitionBy("topic").option("path", f"{work}/feeds"))
    runner.run_to_end(spark, f"{work}/control", lambda: runner.start(writer, f"{work}/checkpoint"))
    return spark.read.schema(SURGE_FEED_SCHEMA).parquet(f"{work}/feeds").select(
        "topic", "emoji_type", "window_start", "value")


def _ingest(spark: SparkSession, tables: str, receipts: bool = True) -> dict:
    work = work_area(spark, "ingest")
    return ingest.run_ingest(spark, stream_table(spark, tables, "ingest_requests"),
                             read_table(spark, tables, "registered_users"),
                             read_table(spark, tables, "emoji_categories"), work, receipts=receipts)


def ingest_job_events(spark: SparkSession, tables: str) -> DataFrame:
    """The ingest job; its published events read back with their request ids."""
    paths = _ingest(spark, tables)
    return decode_events(spark.read.schema(EVENT_SINK_SCHEMA).parquet(paths["events"]), keep=("request_id",))


def published_events(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted events published as keyless JSON, read back and decoded."""
    paths = _ingest(spark, tables, receipts=False)
    return decode_events(spark.read.schema(EVENT_SINK_SCHEMA).parquet(paths["events"]))


def audit_log_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Audit lines appended by the ingest job, read back."""
    paths = _ingest(spark, tables, receipts=False)
    return read_audit_log(spark, paths["audit"])


def end_to_end_feeds(spark: SparkSession, tables: str) -> DataFrame:
    """Posted reactions to the nine subscriber feeds in one streaming query."""
    work = work_area(spark, "end-to-end")
    routes = read_table(spark, tables, "fanout_routes")
    accepted = ingest.accepted_events(stream_table(spark, tables, "ingest_requests"),
                                      read_table(spark, tables, "registered_users"),
                                      read_table(spark, tables, "emoji_categories"))
    timed = accepted.withColumn("event_time", parse_event_time("timestamp"))
    runner.open_control(spark, f"{work}/control")
    surges = agg.surge_stream(timed, runner.control_stream(spark, f"{work}/control"))
    messages = surges.select(result_json().alias("value"))
    copies = fan_out_subscribers(fan_out_clusters(messages, routes), routes)
    writer = (copies.select("topic", "value").writeStream.outputMode("append").format("parquet")
              .partitionBy("topic").option("path", f"{work}/feeds"))
    runner.run_to_end(spark, f"{work}/control", lambda: runner.start(writer, f"{work}/checkpoint"))
    feeds = decode_results(spark.read.schema(FEED_SCHEMA).parquet(f"{work}/feeds"), keep=("topic",))
    return feeds.select(F.col("topic").alias("subscriber_topic"), *RESULT_COLUMNS)


def webhook_deliveries(spark: SparkSession, tables: str, send: Callable[[str], int]) -> DataFrame:
    """The webhook subscriber over the feed of the route that calls it.

    ``send`` posts one envelope and returns the HTTP status (see
    ``surgeline.streaming.broadcast.HttpEndpoint``).
    """
    paths, routes = _broadcast(spark, tables)
    hooked = routes.where(F.col("calls_webhook")).select("cluster_id", "subscriber_topic").distinct()
    # The routing table is configuration: listing it decides which queries start.
    feeds = sorted({(r.cluster_id, r.subscriber_topic) for r in hooked.toLocalIterator()})
    queries = []
    for cluster_id, topic in feeds:
        feed = bc.read_messages(spark, f"{paths['subscribers']}/cluster_id={cluster_id}",
                                bc.SUBSCRIBER_FEED_SCHEMA).where(F.col("topic") == F.lit(topic))
        queries.append(bc.start_webhook_subscriber(feed, send, f"{paths['webhook']}/topic={topic}",
                                                   f"{paths['checkpoints']}/webhook-{topic}"))
    for query in queries:
        runner.await_done(query)
    columns = ("emoji_type", "window_start", "envelope", "status", "delivered", "error")
    nothing = spark.createDataFrame([], "emoji_type string, window_start timestamp, envelope string, "
                                        "status int, delivered boolean, error string")
    try:
        statuses = spark.read.schema(STATUS_SCHEMA).parquet(paths["webhook"])
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return nothing  # no micro-batch ran: the feeds were empty
    return bc.with_result_fields(statuses.withColumn("value", F.col("data"))).select(*columns)


def staged_surges(spark: SparkSession, source: str, work: str, close_at_end: bool) -> DataFrame:
    """Run (or resume) the aggregator over a folder of topic records staged in deliveries.

    Each call processes the files added since the last call on the same
    ``work`` folder; ``close_at_end`` closes all windows after them.
    """
    topic = stream_folder(spark, source, spark.read.parquet(source).schema)
    paths = agg.run_aggregator(spark, topic, work, trigger=None, running_view=False, close_at_end=close_at_end)
    return _read_results(spark, paths["results"])


def staged_window_counts(spark: SparkSession, source: str, work: str, close_at_end: bool) -> DataFrame:
    """Watermarked window counts (no threshold) over staged deliveries of topic records."""
    topic = stream_folder(spark, source, spark.read.parquet(source).schema)
    control = f"{work}/control"
    runner.open_control(spark, control)
    counts = agg.count_stream(timed_topic(topic), runner.control_stream(spark, control))
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", f"{work}/counts")
    if close_at_end:
        runner.run_to_end(spark, control, lambda: runner.start(writer, f"{work}/checkpoint"))
    else:
        runner.await_done(runner.start(writer, f"{work}/checkpoint"))
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{work}/counts")


def staged_ingest(spark: SparkSession, source: str, users: DataFrame, categories: DataFrame,
                  work: str) -> DataFrame:
    """Run (or resume) the ingest job over staged request deliveries; events read back."""
    requests = stream_folder(spark, source, spark.read.parquet(source).schema)
    paths = ingest.run_ingest(spark, requests, users, categories, work, receipts=False)
    return decode_events(spark.read.schema(EVENT_SINK_SCHEMA).parquet(paths["events"]))
