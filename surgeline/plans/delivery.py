"""Fan-out of the topic's surges to clusters and subscribers (batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.config import materialize, work_area
from surgeline.functions.codec import decode_object, format_subscriber_lines, result_json, utf8_text, webhook_envelope
from surgeline.operators.fanout import fan_out_clusters, fan_out_subscribers
from surgeline.operators.quantiles import delay_percentiles
from surgeline.plans.topic import topic_surges
from surgeline.sources.feeds import read_feed, write_feed
from surgeline.sources.tables import read_table

DEFAULT_FEED = "cluster3_subscriber3_topic"


def _routes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "fanout_routes")


def surge_message_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Surges as messages, keeping their identity: ``emoji_type, window_start, key, value``."""
    found = topic_surges(spark, tables)
    return found.select("emoji_type", "window_start", F.col("emoji_type").alias("key"),
                        result_json().alias("value"))


def cluster_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Each surge message once per cluster topic, key dropped."""
    copies = fan_out_clusters(surge_message_rows(spark, tables), _routes(spark, tables))
    return copies.select("cluster_id", "topic", "emoji_type", "window_start", "value")


def _subscriber_copies(spark: SparkSession, tables: str, routes: DataFrame | None = None) -> DataFrame:
    routes = routes if routes is not None else _routes(spark, tables)
    clusters = fan_out_clusters(surge_message_rows(spark, tables), routes)
    return fan_out_subscribers(clusters, routes)


def subscriber_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Each cluster message once per subscriber of its cluster: nine per surge."""
    return _subscriber_copies(spark, tables).select(
        "cluster_id", "subscriber_id", "topic", "emoji_type", "window_start", "value")


def subscriber_line_table(spark: SparkSession, tables: str) -> DataFrame:
    """The line each subscriber prints for each delivery."""
    return format_subscriber_lines(_subscriber_copies(spark, tables),
                                   keep=("cluster_id", "subscriber_id", "emoji_type", "window_start"))


def webhook_envelopes(spark: SparkSession, tables: str) -> DataFrame:
    """Envelopes of the feed whose subscriber calls the webhook."""
    routes = _routes(spark, tables)
    hook = routes.where(F.col("calls_webhook"))
    feed = _subscriber_copies(spark, tables, routes).join(
        hook.select("cluster_id", "subscriber_id"), ["cluster_id", "subscriber_id"], "left_semi")
    return webhook_envelope(feed, keep=("emoji_type", "window_start"))


def feed_check(feeds: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare delivered feeds with the expected messages, per topic.

    ``feeds`` and ``expected`` both have ``topic, value``; ``expected`` holds
    each topic's messages once.  ``messages`` counts deliveries, ``missing``
    expected messages never delivered, ``extra`` deliveries matching nothing
    expected or repeating one.
    """
    got = feeds.groupBy("topic", "value").agg(F.count(F.lit(1)).alias("_got"))
    want = expected.select("topic", "value").distinct().withColumn("_want", F.lit(1))
    both = got.join(want, ["topic", "value"], "full")
    g, w = F.coalesce(F.col("_got"), F.lit(0)), F.coalesce(F.col("_want"), F.lit(0))
    return both.groupBy(F.col("topic").alias("subscriber_topic")).agg(
        F.sum(g).cast("long").alias("messages"),
        F.count_if((w > 0) & (g == 0)).alias("missing"),
        F.sum(g - F.least(g, w)).cast("long").alias("extra"))


def feed_consistency(spark: SparkSession, tables: str, feeds: str | None = None) -> DataFrame:
    """Check each subscriber feed against the surge set, one row per feed.

    ``feeds`` is a feed folder written by a broadcast.  Without one, the surges
    are delivered to a new folder first.
    """
    routes = _routes(spark, tables)
    messages = materialize(surge_message_rows(spark, tables), "surge-messages")
    if feeds is None:
        feeds = work_area(spark, "feeds")
        write_feed(fan_out_subscribers(fan_out_clusters(messages, routes), routes).select("topic", "value"), feeds)
    topics = routes.select(F.col("subscriber_topic").alias("topic")).distinct()
    delivered = spark.read.schema("value string, topic string").parquet(feeds)
    found = feed_check(delivered, messages.select("value").crossJoin(topics))
    return topics.withColumnRenamed("topic", "subscriber_topic").join(found, "subscriber_topic", "left").na.fill(0)


def _surges_named_in(rows: DataFrame, text: str, at: str, *keep: str) -> DataFrame:
    """Earliest time ``at`` per surge (its category and window start, as text) found in JSON messages."""
    surge = decode_object(text, "emoji_type string, window_start string")
    named = rows.select(*keep, at, surge.alias("emoji_type", "window_start")).dropna(subset=["emoji_type", "window_start"])
    return named.groupBy(*keep, "emoji_type", "window_start").agg(F.min(at).alias(at))


def fanout_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Per subscriber feed: surges delivered and not, and median, 99th percentile and largest lag in seconds.

    The percentiles are exact lags.
    """
    topic = read_table(spark, tables, "surge_topic").select("broker_time", utf8_text("record_value").alias("record_value"))
    published = materialize(_surges_named_in(topic, "record_value", "broker_time"), "published-surges")
    received = _surges_named_in(read_table(spark, tables, "feed_deliveries"), "message", "delivered_at", "subscriber_topic")
    lags = received.join(published, ["emoji_type", "window_start"]).select(
        "subscriber_topic", (F.unix_micros("delivered_at") - F.unix_micros("broker_time")).alias("delay"))
    found = delay_percentiles(lags, "subscriber_topic", median_lag=50, p99_lag=99)
    feeds = _routes(spark, tables).select("subscriber_topic").distinct()
    delivered = F.coalesce("delays", F.lit(0))
    return (feeds.join(found, "subscriber_topic", "left").crossJoin(published.agg(F.count(F.lit(1)).alias("surges")))
            .select("subscriber_topic", delivered.alias("delivered"), (F.col("surges") - delivered).alias("undelivered"),
                    "median_lag", "p99_lag", F.col("largest").alias("max_lag")))


def subscription_feed(spark: SparkSession, tables: str, topic: str = DEFAULT_FEED) -> DataFrame:
    """One named feed (cluster or subscriber topic) as ``topic, value``.

    All twelve feeds are written to one folder partitioned by topic; reading
    one prunes the others.
    """
    folder = work_area(spark, "feeds")
    routes = _routes(spark, tables)
    clusters = fan_out_clusters(materialize(surge_message_rows(spark, tables), "surge-messages"), routes)
    write_feed(clusters.select("topic", "value"), folder)
    write_feed(fan_out_subscribers(clusters, routes).select("topic", "value"), folder)
    return read_feed(spark, folder, topic).select("topic", "value")
