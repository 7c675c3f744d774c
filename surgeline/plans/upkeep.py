"""Reports and repairs for the people who run the service (batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgeline.config import materialize, work_area
from surgeline.functions.codec import decode_object, utf8_text
from surgeline.operators.admission import admit_users, reject_users
from surgeline.operators.quantiles import delay_percentiles
from surgeline.plans.topic import user_sessions
from surgeline.sources.feeds import write_feed
from surgeline.sources.tables import posted_events, read_table, timed_topic

SURGE_NAME = "emoji_type string, window_start string"


def append_delays(spark: SparkSession, tables: str) -> DataFrame:
    """Per minute of receipt: requests sent to the topic, how many were appended, and the delay until then in seconds."""
    sends = read_table(spark, tables, "topic_sends").groupBy("request_id").agg(F.min("appended_at").alias("appended_at"))
    requests = read_table(spark, tables, "ingest_requests").select("request_id", "received_at")
    sent = materialize(requests.join(sends, "request_id").select(
        F.date_trunc("minute", "received_at").alias("minute"), (F.unix_micros("appended_at") - F.unix_micros("received_at")).alias("delay")), "sent-requests")
    delays = delay_percentiles(sent.where("delay is not null"), "minute", median_delay=50, p99_delay=99)
    return (sent.groupBy("minute").agg(F.count(F.lit(1)).alias("sent")).join(delays, "minute", "left")
            .select("minute", "sent", F.coalesce("delays", F.lit(0)).alias("appended"), "median_delay", "p99_delay", F.col("largest").alias("max_delay")))


def audience_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Per minute: viewers who were there, and visits that began and ended.

    Visits of one viewer are at least ten minutes apart, so no minute has two
    of them and visits can be counted for viewers.  Only the minutes in which
    the number changes are put in order.
    """
    visits = user_sessions(spark, tables)
    minute = 60
    began, ended = (F.floor(F.unix_seconds(c) / minute) for c in ("session_start", "session_end"))
    zero, one = F.lit(0), F.lit(1)
    changes = (visits.select(F.explode(F.array(
        F.struct(began.alias("at"), one.alias("step"), one.alias("came"), zero.alias("went")),
        F.struct(ended.alias("at"), zero.alias("step"), zero.alias("came"), one.alias("went")),
        F.struct((ended + 1).alias("at"), (-one).alias("step"), zero.alias("came"), zero.alias("went")))).alias("change"))
        .select("change.*").groupBy("at").agg(*(F.sum(c).alias(c) for c in ("step", "came", "went"))))
    order = Window.orderBy("at")
    steady = changes.select("at", F.sum("step").over(order).alias("viewers"), "came", "went", F.lead("at").over(order).alias("next")).where("viewers > 0")
    minutes = steady.select("at", "viewers", "came", "went", F.explode(F.sequence("at", F.col("next") - 1)).alias("minute"))
    first = F.col("minute") == F.col("at")
    return minutes.select(F.timestamp_seconds(F.col("minute") * minute).alias("minute"), "viewers",
                          F.when(first, F.col("came")).otherwise(0).alias("came"), F.when(first, F.col("went")).otherwise(0).alias("went"))


def unknown_glyphs(spark: SparkSession, tables: str) -> DataFrame:
    """What registered users sent that the glyph lookup doesn't know: requests and distinct users of each text."""
    posted = posted_events(read_table(spark, tables, "ingest_requests"), keep=())
    per_user = posted.groupBy("user_id", "emoji_type").agg(F.count(F.lit(1)).alias("n"))  # a load client brings few rows to the joins
    glyphs = read_table(spark, tables, "emoji_categories").select(F.col("glyph").alias("emoji_type"))
    unknown = admit_users(per_user, read_table(spark, tables, "registered_users")).join(glyphs, "emoji_type", "left_anti")
    return unknown.groupBy("emoji_type").agg(F.sum("n").alias("requests"), F.count(F.lit(1)).alias("users"))


def resent_surges(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write each published surge that a subscriber never received to that subscriber's topic again; what was written.

    ``out`` is a feed folder (a new one by default).  Messages that it already
    holds count as delivered, so a second run on it writes nothing.  Of a
    surge's records the latest is sent.
    """
    out = out or work_area(spark, "resent")
    routes = read_table(spark, tables, "fanout_routes").select("subscriber_topic").distinct()
    records = read_table(spark, tables, "surge_topic").select("broker_time", "topic_partition", "record_offset", utf8_text("record_value").alias("message"))
    latest = F.max_by("message", F.struct("broker_time", "topic_partition", "record_offset")).alias("message")
    name = ["emoji_type", "window_start"]
    published = (records.select("*", decode_object("message", SURGE_NAME).alias(*name)).dropna(subset=name)
                 .groupBy(*name).agg(latest))
    nothing = spark.createDataFrame([], "value string, topic string")
    write_feed(nothing, out)
    again = spark.read.schema(nothing.schema).parquet(out).select(F.col("topic").alias("subscriber_topic"), F.col("value").alias("message"))
    messages = read_table(spark, tables, "feed_deliveries").select("subscriber_topic", "message").unionByName(again)
    delivered = messages.select("subscriber_topic", decode_object("message", SURGE_NAME).alias(*name)).distinct()
    lost = materialize(published.crossJoin(routes).join(delivered, ["subscriber_topic", *name], "left_anti"), "lost-surges")
    write_feed(lost.select(F.col("message").alias("value"), F.col("subscriber_topic").alias("topic")), out)
    return lost.select("subscriber_topic", *name, "message")


def archive_without_departed_users(spark: SparkSession, tables: str) -> DataFrame:
    """Archive the countable events by hour, erase the ids of people who are not registered in it, and read it back.

    Only hours that hold such an id are written anew, each in full, so no file
    keeps one; the reactions stay.
    """
    archive = work_area(spark, "event-archive")
    key = ["topic_partition", "record_offset"]
    timed = timed_topic(read_table(spark, tables, "event_topic"), keep=(*key, "broker_time")).where(F.col("event_time").isNotNull())
    hour = F.floor(F.unix_seconds("event_time") / 3600).alias("event_hour")
    events = timed.select(*key, "broker_time", "user_id", "emoji_type", "event_time", hour).dropDuplicates(key)
    events.write.partitionBy("event_hour").parquet(archive)
    erase_unregistered(spark.read.schema(events.schema).parquet(archive), read_table(spark, tables, "registered_users")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("event_hour").parquet(archive)
    return spark.read.schema(events.schema).parquet(archive).drop("event_hour")


def erase_unregistered(archive: DataFrame, users: DataFrame) -> DataFrame:
    """The hours of an archive (``event_hour``) with an unregistered ``user_id``, all their rows, with such ids null.

    An hour can hold much of a broadcast, so rows are never brought together by
    hour: every task gets the list of hours, which is as short as the archive's
    list of folders.  Each user counts once an hour in the search for departed
    ones.  The rows are written to a table of their own first, so the archive can
    be overwritten with them.
    """
    present = archive.where("user_id is not null").select("event_hour", "user_id").distinct()
    departed = materialize(reject_users(present, users), "departed-users")
    hours = F.broadcast(departed.select("event_hour").distinct())
    flagged = archive.join(hours, "event_hour", "left_semi").join(departed.withColumn("departed", F.lit(True)), ["event_hour", "user_id"], "left")
    erased = flagged.withColumn("user_id", F.when(F.col("departed").isNull(), F.col("user_id")))
    return materialize(erased.select(*archive.columns), "erased-hours")
