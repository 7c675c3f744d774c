"""The surge aggregator: event topic in, surge messages out.

Read the classified event topic as a stream, take the event time from the
client's time text, apply a 2-second watermark, count categories in 2-second
windows and keep counts above 220.  The publishing query runs in append mode,
so each surge is published once, when the watermark passes its window's end;
an optional running view (update mode) shows counts as they grow.  Each query
keeps offsets, watermark and open windows in its own checkpoint.  Both can
stream from a narrow table of decoded events, so that each record is decoded once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surgeline.config import PUBLISH_TRIGGER, SURGE_THRESHOLD, WATERMARK_DELAY, WINDOW_DURATION
from surgeline.functions.codec import encode_results
from surgeline.operators.windows import surges, window_counts, flatten_windows, with_lateness
from surgeline.sources.tables import timed_topic
from surgeline.streaming import runner


# Most rows that Spark prints of one batch.
ALL_ROWS = 2_147_483_631
TIMED_SCHEMA = "emoji_type string, event_time timestamp"


@dataclass(frozen=True)
class SurgeSettings:
    threshold: int = SURGE_THRESHOLD
    window: str = WINDOW_DURATION
    delay: str = WATERMARK_DELAY
    accept_iso: bool = True


def weighted_events(timed: DataFrame, control: DataFrame | None = None) -> DataFrame:
    """``emoji_type, event_time, weight``; end-of-stream markers weigh 0."""
    events = timed.select("emoji_type", "event_time", F.lit(1).alias("weight"))
    if control is None:
        return events
    markers = control.select(F.lit(None).cast("string").alias("emoji_type"), "event_time",
                             F.lit(0).alias("weight"))
    return events.unionByName(markers)


def surge_stream(timed: DataFrame, control: DataFrame | None = None,
                 settings: SurgeSettings = SurgeSettings()) -> DataFrame:
    """Watermarked surges of a timed event stream (``emoji_type, event_time``)."""
    watermarked = with_lateness(weighted_events(timed, control), settings.delay)
    return surges(watermarked, settings.threshold, settings.window, weight="weight")


def count_stream(timed: DataFrame, control: DataFrame | None = None,
                 settings: SurgeSettings = SurgeSettings()) -> DataFrame:
    """Watermarked window counts, no threshold; markers leave no row."""
    watermarked = with_lateness(weighted_events(timed, control), settings.delay)
    counts = flatten_windows(window_counts(watermarked, settings.window, weight="weight"))
    return counts.where(F.col("count") > 0)


def topic_surge_stream(topic_stream: DataFrame, control: DataFrame | None = None,
                       settings: SurgeSettings = SurgeSettings()) -> DataFrame:
    """Surges of the event topic stream: raw records, or events that ``start_decoder`` wrote."""
    decoded = "event_time" in topic_stream.columns
    timed = topic_stream if decoded else timed_topic(topic_stream, accept_iso=settings.accept_iso)
    return surge_stream(timed, control, settings)


def start_decoder(topic_stream: DataFrame, events: str, checkpoint: str,
                  settings: SurgeSettings = SurgeSettings(), trigger: str | None = None) -> StreamingQuery:
    """Decode every topic record once into a narrow table of categories and event times."""
    timed = timed_topic(topic_stream, accept_iso=settings.accept_iso).select("emoji_type", "event_time")
    return runner.start(timed.writeStream.format("parquet").option("path", events), checkpoint, trigger)


def start_publisher(surge_df: DataFrame, results: str, checkpoint: str,
                    trigger: str | None = PUBLISH_TRIGGER) -> StreamingQuery:
    """Publish each surge once as a keyed JSON message (append mode, file sink)."""
    messages = encode_results(surge_df)
    writer = messages.writeStream.outputMode("append").format("parquet").option("path", results)
    return runner.start(writer, checkpoint, trigger)


def start_running_view(surge_df: DataFrame, record: str, checkpoint: str,
                       trigger: str | None = PUBLISH_TRIGGER) -> StreamingQuery:
    """Update-mode view: each micro-batch records the surges whose count changed.

    Each batch has a folder of its own, so a retried batch overwrites itself
    rather than repeating.
    """
    view = surge_df.select("emoji_type", "count", "window_start", "window_end")

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{record}/batch={batch_id}")

    return runner.start(view.writeStream.outputMode("update").foreachBatch(emit), checkpoint, trigger)


def start_console(surge_df: DataFrame, checkpoint: str, trigger: str | None = PUBLISH_TRIGGER,
                  rows: int = ALL_ROWS) -> StreamingQuery:
    """Print surges with the console sink, untruncated, in update mode."""
    view = surge_df.select("emoji_type", "count", "window_start", "window_end")
    writer = (view.writeStream.outputMode("update").format("console")
              .option("truncate", "false").option("numRows", rows))
    return runner.start(writer, checkpoint, trigger)


def run_aggregator(spark: SparkSession, topic_stream: DataFrame, work: str,
                   settings: SurgeSettings = SurgeSettings(), trigger: str | None = PUBLISH_TRIGGER,
                   running_view: bool = True, close_at_end: bool = True, decode_once: bool = False) -> dict:
    """Run the aggregator over the topic until all data is published.

    One entry point starts both queries: the publisher and, optionally, the
    running view (console sink, update mode, untruncated).  With
    ``close_at_end`` an end-of-stream marker is added to the control folder
    once all data is processed, so every window closes and is published.
    With ``decode_once`` the topic's present records are first decoded into a
    table that both queries stream from, which costs less than decoding them in
    each query.  Checkpoints belong to what they read: a resumed ``work`` folder
    needs the same choice as before.
    Returns the folders it wrote.
    """
    paths = {"results": f"{work}/results", "control": f"{work}/control", "checkpoints": f"{work}/checkpoints"}
    runner.open_control(spark, paths["control"])
    if decode_once:
        runner.await_done(start_decoder(topic_stream, f"{work}/events", f"{paths['checkpoints']}/decoder", settings))
        topic_stream = spark.readStream.schema(TIMED_SCHEMA).parquet(f"{work}/events")
    control = runner.control_stream(spark, paths["control"])

    def begin_publisher() -> StreamingQuery:
        return start_publisher(topic_surge_stream(topic_stream, control, settings), paths["results"],
                               f"{paths['checkpoints']}/publisher", trigger)

    def begin_view() -> StreamingQuery:
        return start_console(topic_surge_stream(topic_stream, control, settings), f"{paths['checkpoints']}/view", trigger)

    begin = [begin_publisher, begin_view] if running_view else [begin_publisher]
    queries = [start() for start in begin]
    for query in queries:
        if trigger is None:
            runner.await_done(query)
        else:
            query.processAllAvailable()
    if close_at_end:
        runner.write_end_marker(spark, paths["control"])
        for query in [start() for start in begin] if trigger is None else queries:
            runner.await_done(query) if trigger is None else runner.drain_and_stop(query)
    elif trigger is not None:
        for query in queries:
            query.stop()
    return paths
