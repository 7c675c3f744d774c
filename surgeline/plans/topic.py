"""Analyses of the classified event topic (batch).

The topic's ``emoji_type`` is already a category and is used as given (null
is its own group).  Every record counts, repeats included, unless a plan
says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgeline.config import SURGE_THRESHOLD, WINDOW_DURATION, materialize, work_area
from surgeline.functions.codec import decode_results, encode_results, is_json_object, utf8_text
from surgeline.operators import windows as W
from surgeline.sources.tables import decoded_topic, read_table, timed_topic

SWEEP_THRESHOLDS = (100, 150, 200, 220, 250, 300, 400)


def _topic(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "event_topic")


def topic_surges(spark: SparkSession, tables: str, threshold: int = SURGE_THRESHOLD,
                 accept_iso: bool = True) -> DataFrame:
    """Surges of the whole topic: ``emoji_type, window_start, window_end, count``."""
    return W.surges(timed_topic(_topic(spark, tables), accept_iso=accept_iso), threshold)


def decoded_records(spark: SparkSession, tables: str) -> DataFrame:
    """Every record's JSON as ``user_id, emoji_type, timestamp`` text; junk gives nulls."""
    return decoded_topic(_topic(spark, tables))


def record_event_times(spark: SparkSession, tables: str, accept_iso: bool = True) -> DataFrame:
    """Each record's time text and its whole-second event time (null if bad)."""
    timed = timed_topic(_topic(spark, tables), keep=("topic_partition", "record_offset"), accept_iso=accept_iso)
    return timed.select("topic_partition", "record_offset", "timestamp", "event_time")


def category_window_counts(spark: SparkSession, tables: str, duration: str = WINDOW_DURATION) -> DataFrame:
    """Events per category and tumbling window, flat: no threshold."""
    counts = W.window_counts(timed_topic(_topic(spark, tables)), duration)
    return W.flatten_windows(counts)


def threshold_surges(spark: SparkSession, tables: str, threshold: int = SURGE_THRESHOLD) -> DataFrame:
    """Window counts strictly above ``threshold``."""
    return W.filter_threshold(category_window_counts(spark, tables), threshold)


def scaled_window_counts(spark: SparkSession, tables: str, divisor: int = 1) -> DataFrame:
    """Window counts with ``scaled_count = count div divisor``."""
    return W.scale_counts(category_window_counts(spark, tables), divisor)


def surge_representatives(spark: SparkSession, tables: str) -> DataFrame:
    """One row per surge, whatever its count."""
    return topic_surges(spark, tables)


def surge_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Surges as keyed messages: ``key`` (category), ``value`` (JSON)."""
    return encode_results(topic_surges(spark, tables))


def surge_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Surge messages decoded again; equal to the surges."""
    return decode_results(surge_messages(spark, tables))


def surges_epoch_only(spark: SparkSession, tables: str) -> DataFrame:
    """Surges when only epoch-second times count and ISO text is rejected."""
    return topic_surges(spark, tables, accept_iso=False).select(
        "emoji_type", "count", "window_start", "window_end")


def deduplicated_surges(spark: SparkSession, tables: str) -> DataFrame:
    """Surges after collapsing byte-identical record values into one event."""
    distinct_values = _topic(spark, tables).select("record_value").distinct()
    return W.surges(timed_topic(distinct_values)).select("emoji_type", "count", "window_start", "window_end")


def repeated_values(spark: SparkSession, tables: str) -> DataFrame:
    """Values written as two or more records, with the broker time span of the copies.

    A record is a ``(topic_partition, record_offset)`` pair; rows repeated
    with the same pair are one record.  Most values are written once, so only
    rows whose value's checksum occurs again are shuffled with their values and
    compared by their bytes.
    """
    rows = _topic(spark, tables).select("topic_partition", "record_offset", "broker_time", "record_value")
    valued = rows.where(F.col("record_value").isNotNull())
    checksum = F.xxhash64("record_value")
    # Written out, so that the planner knows its size and broadcasts it only while it is small.
    again = materialize(valued.groupBy(checksum.alias("checksum")).agg(F.count(F.lit(1)).alias("rows"))
                        .where(F.col("rows") >= 2).select("checksum"), "repeated-checksums")
    # Rows without a partition or offset are one record too, whatever their values.
    placed = F.col("topic_partition").isNotNull() & F.col("record_offset").isNotNull()
    records = (valued.where(placed).join(again, checksum == F.col("checksum"), "left_semi")
               .unionByName(rows.where(~placed))
               .dropDuplicates(["topic_partition", "record_offset"]))
    return (records.where(F.col("record_value").isNotNull())
            .groupBy("record_value")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("broker_time").alias("first_broker_time"),
                 F.max("broker_time").alias("last_broker_time"))
            .where(F.col("records") >= 2))


def largest_surges(spark: SparkSession, tables: str, top: int = 10) -> DataFrame:
    """The ``top`` largest surges: count desc, then window start, then category."""
    order = [F.col("count").desc(), F.col("window_start").asc(), F.col("emoji_type").asc()]
    best = topic_surges(spark, tables).orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "emoji_type", "window_start", "window_end", "count")


def window_audience(spark: SparkSession, tables: str, sketch_bits: int = 14) -> DataFrame:
    """Rows and approximate distinct users per window and category (HyperLogLog sketches of up to ``2 ** sketch_bits`` cells)."""
    timed = timed_topic(_topic(spark, tables)).where(F.col("event_time").isNotNull())
    counts = (timed.groupBy(F.window("event_time", WINDOW_DURATION).alias("window"), "emoji_type")
              .agg(F.count(F.lit(1)).alias("count"),
                   F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(sketch_bits))).alias("users")))
    return counts.select("emoji_type", F.col("window.start").alias("window_start"), "count", "users")


def category_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Timed events and distinct users per category over the whole broadcast."""
    timed = timed_topic(_topic(spark, tables)).where(F.col("event_time").isNotNull())
    return timed.groupBy("emoji_type").agg(F.count(F.lit(1)).alias("events"),
                                           F.count_distinct("user_id").alias("users"))


def surge_episode_table(spark: SparkSession, tables: str, window_seconds: int = 2) -> DataFrame:
    """Back-to-back surge windows of one category merged into episodes.

    Surges are at most one per window and category, so each category's run
    is bounded by the broadcast length, not by the number of events.  A run
    of touching windows has a constant ``start / width - row_number``.
    """
    found = topic_surges(spark, tables)
    by_start = Window.partitionBy("emoji_type").orderBy("window_start")
    runs = found.withColumn(
        "_run", F.floor(F.unix_seconds("window_start") / window_seconds) - F.row_number().over(by_start))
    return (runs.groupBy("emoji_type", "_run")
            .agg(F.min("window_start").alias("episode_start"), F.max("window_end").alias("episode_end"),
                 F.count(F.lit(1)).alias("windows"), F.sum("count").alias("total"),
                 F.max("count").alias("peak"))
            .drop("_run"))


def surge_contributor_table(spark: SparkSession, tables: str, threshold: int = SURGE_THRESHOLD) -> DataFrame:
    """Distinct users of each surge and its top user with their row count.

    Ties for the top go to the smallest user id (code point order).  Counts
    are aggregated per window, category and user first, so a load client
    posting a tenth of all events adds one row per window, not per event.
    """
    timed = timed_topic(_topic(spark, tables)).where(F.col("event_time").isNotNull())
    per_user = (timed.groupBy(F.window("event_time", WINDOW_DURATION).alias("window"), "emoji_type", "user_id")
                .agg(F.count(F.lit(1)).alias("rows")))
    candidate = F.when(F.col("user_id").isNotNull(),
                       F.struct((-F.col("rows")).alias("neg_rows"), F.col("user_id").alias("user_id")))
    per_window = (per_user.groupBy("window", "emoji_type")
                  .agg(F.sum("rows").alias("count"), F.count("user_id").alias("users"),
                       F.min(candidate).alias("_top")))
    return (per_window.where(F.col("count") > F.lit(threshold))
            .select("emoji_type", F.col("window.start").alias("window_start"), "count", "users",
                    F.col("_top.user_id").alias("top_user"), (-F.col("_top.neg_rows")).alias("top_rows")))


def category_minute_shares(spark: SparkSession, tables: str) -> DataFrame:
    """Per minute of event time, each category's events and share of the minute's events.

    Counts are aggregated per minute and category first; the share divides by
    the minute total over that small table (one row per minute and category).
    """
    timed = timed_topic(_topic(spark, tables)).where(F.col("event_time").isNotNull())
    counts = (timed.groupBy(F.date_trunc("minute", "event_time").alias("minute_start"), "emoji_type")
              .agg(F.count(F.lit(1)).alias("events")))
    minute = Window.partitionBy("minute_start")
    return counts.withColumn("share", F.col("events") / F.sum("events").over(minute))


def user_sessions(spark: SparkSession, tables: str, pause_seconds: int = 600) -> DataFrame:
    """Each user's visits: runs of events less than ``pause_seconds`` apart.

    Events are counted per user and second first, so the window over a user
    holds at most one row per second of the broadcast, however often they react.
    """
    timed = timed_topic(_topic(spark, tables)).where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
    seconds = timed.groupBy("user_id", "event_time").agg(F.count(F.lit(1)).alias("n"))
    by_time = Window.partitionBy("user_id").orderBy("event_time")
    pause = F.unix_seconds("event_time") - F.unix_seconds(F.lag("event_time").over(by_time))
    visits = (seconds.withColumn("_new", F.when(pause >= pause_seconds, 1).otherwise(0))
              .withColumn("_visit", F.sum("_new").over(by_time)))
    return (visits.groupBy("user_id", "_visit")
            .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"), F.sum("n").alias("events"))
            .drop("_visit"))


def archived_records(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Keep the topic as a typed table by event hour; return the archive read back.

    One table under ``out`` (a new folder by default) takes every record once.
    Records with an event time lie under ``archived=true`` and their UTC hour
    (hours since 1970), the others under ``archived=false`` with their original
    value.  Records that the table already holds are left out, so a repeated
    run adds nothing and later records can be added to it.
    """
    out = out or work_area(spark, "topic-archive")
    key = ["topic_partition", "record_offset"]
    timed = timed_topic(_topic(spark, tables), keep=(*key, "broker_time", "record_value"))
    archived = F.col("event_time").isNotNull()
    records = timed.select(*key, "broker_time", "user_id", "emoji_type", "event_time",
                           F.when(~archived, F.col("record_value")).alias("record_value"), archived.alias("archived"),
                           F.floor(F.unix_seconds("event_time") / 3600).alias("event_hour")).dropDuplicates(key)

    def write(rows: DataFrame) -> None:
        rows.write.mode("append").partitionBy("archived", "event_hour").parquet(out)

    write(records.limit(0))  # a new archive is an empty table
    table = spark.read.schema(records.schema).parquet(out)
    write(records.join(table.select(*key), key, "left_anti"))
    return (spark.read.schema(records.schema).parquet(out).where("archived")
            .select(*key, "broker_time", "user_id", "emoji_type", "event_time"))


def threshold_sweep(spark: SparkSession, tables: str, thresholds: tuple[int, ...] = SWEEP_THRESHOLDS) -> DataFrame:
    """How many surges each candidate threshold gives, in one pass over the counts."""
    counts = category_window_counts(spark, tables)
    totals = counts.agg(*[F.count_if(F.col("count") > F.lit(t)).alias(f"t{t}") for t in thresholds])
    pairs = ", ".join(f"{t}, t{t}" for t in thresholds)
    return totals.selectExpr(f"stack({len(thresholds)}, {pairs}) AS (threshold, surges)") \
        .select(F.col("threshold").cast("int"), F.col("surges").cast("long"))


def quarantine_reason() -> F.Column:
    """``undecodable`` (null, non-UTF-8 or not a JSON object), ``no_time``, or null."""
    text = utf8_text("record_value")
    return (F.when(text.isNull() | ~F.coalesce(is_json_object(text), F.lit(False)), F.lit("undecodable"))
            .when(F.col("event_time").isNull(), F.lit("no_time")))


def quarantined_records(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Split the topic into passing and quarantined records; return the quarantined.

    All records are written once, to ``out`` (a new folder by default), divided
    by ``reason``; passing records have none.  Only quarantined ones are read back.
    """
    out = out or work_area(spark, "quarantine-records")
    timed = timed_topic(_topic(spark, tables), keep=("topic_partition", "record_offset", "broker_time",
                                                     "record_key", "record_value"))
    checked = timed.withColumn("reason", quarantine_reason())
    checked.write.partitionBy("reason").parquet(out)
    return (spark.read.schema(checked.schema).parquet(out).where(F.col("reason").isNotNull())
            .select("topic_partition", "record_offset", "reason"))
