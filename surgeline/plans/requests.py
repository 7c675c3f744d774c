"""Analyses of posted reactions (batch): admission, receipts, rates, registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgeline.config import ACCEPTED_STATUS, REFUSED_STATUS, SURGE_THRESHOLD, work_area
from surgeline.functions.codec import encode_events, is_json_object
from surgeline.functions.event_time import parse_event_time
from surgeline.functions.text import fold_user_id
from surgeline.operators import admission as A
from surgeline.operators import windows as W
from surgeline.operators.lookups import classify_reactions
from surgeline.sources.tables import posted_events, read_table


def _requests(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "ingest_requests")


def _users(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "registered_users")


def _categories(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "emoji_categories")


def projected_requests(spark: SparkSession, tables: str) -> DataFrame:
    """``request_id, user_id, emoji_type, timestamp`` of every posted body."""
    return posted_events(_requests(spark, tables))


def classified_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Every request with its glyph replaced by a category."""
    return classify_reactions(projected_requests(spark, tables), _categories(spark, tables))


def admitted_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Requests of registered users, glyph unclassified."""
    return A.admit_users(projected_requests(spark, tables), _users(spark, tables))


def rejected_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Requests of unregistered or missing users."""
    return A.reject_users(projected_requests(spark, tables), _users(spark, tables))


def request_receipts(spark: SparkSession, tables: str) -> DataFrame:
    """One receipt per request: 200 with the classified event, or 403."""
    return A.ingest_receipts(projected_requests(spark, tables), _users(spark, tables), _categories(spark, tables))


def accepted_events(spark: SparkSession, tables: str) -> DataFrame:
    """Admitted requests, classified: ``request_id, user_id, emoji_type, timestamp``."""
    return classify_reactions(admitted_requests(spark, tables), _categories(spark, tables))


def encoded_accepted_events(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted events as event JSON: ``request_id, value``."""
    return encode_events(accepted_events(spark, tables))


def _timed_requests(spark: SparkSession, tables: str) -> DataFrame:
    return projected_requests(spark, tables).withColumn("event_time", parse_event_time("timestamp"))


def submissions_per_second(spark: SparkSession, tables: str) -> DataFrame:
    """Requests per user id (as sent) and event-time second, rejected ones included."""
    return W.ingest_rate(_timed_requests(spark, tables))


def user_peak_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Per user id: requests, active seconds and the busiest second's requests."""
    timed = _timed_requests(spark, tables).where(F.col("user_id").isNotNull())
    per_second = W.ingest_rate(timed)
    return per_second.groupBy("user_id").agg(F.sum("count").alias("requests"),
                                              F.count(F.lit(1)).alias("active_seconds"),
                                              F.max("count").alias("peak_per_second"))


def unregistered_user_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Unregistered user ids (null as one row): requests and first/last receipt time."""
    events = posted_events(_requests(spark, tables), keep=("request_id", "received_at"))
    refused = A.reject_users(events, _users(spark, tables))
    return refused.groupBy("user_id").agg(F.count(F.lit(1)).alias("requests"),
                                          F.min("received_at").alias("first_received"),
                                          F.max("received_at").alias("last_received"))


def receipt_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Requests answered 200 and 403."""
    flagged = A.flag_registered(projected_requests(spark, tables), _users(spark, tables))
    status = F.when(F.col("registered"), F.lit(ACCEPTED_STATUS)).otherwise(F.lit(REFUSED_STATUS)).cast("int")
    return flagged.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("requests"))


def request_surges(spark: SparkSession, tables: str, threshold: int = SURGE_THRESHOLD) -> DataFrame:
    """Surges straight from posted requests: admit, classify, parse time, count."""
    timed = accepted_events(spark, tables).withColumn("event_time", parse_event_time("timestamp"))
    return W.surges(timed, threshold).select("emoji_type", "count", "window_start", "window_end")


def registry_issues(spark: SparkSession, tables: str) -> DataFrame:
    """Registry problems per distinct id: ``repeated``, ``padded``, ``lookalike``.

    Lookalikes are distinct ids that become equal after trimming, lower-casing
    and NFC normalisation.  This is a report only: admission stays exact.
    """
    ids = _users(spark, tables).where(F.col("user_id").isNotNull()) \
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    folded = ids.withColumn("_fold", fold_user_id("user_id"))
    twins = folded.withColumn("_ids", F.count(F.lit(1)).over(Window.partitionBy("_fold")))
    issues = F.array_compact(F.array(
        F.when(F.col("rows") > 1, F.lit("repeated")),
        F.when(F.col("user_id").rlike(r"(?U)^\s|\s$"), F.lit("padded")),
        F.when(F.col("_ids") > 1, F.lit("lookalike"))))
    return twins.select("user_id", F.explode(issues).alias("issue"), "rows")


def request_quarantine_reason() -> F.Column:
    """``bad_body``, ``no_user`` or ``bad_time`` (first match), or null."""
    good_body = F.coalesce(is_json_object("body"), F.lit(False))
    return (F.when(~good_body, F.lit("bad_body"))
            .when(F.col("user_id").isNull() | (F.col("user_id") == F.lit("")), F.lit("no_user"))
            .when(F.col("event_time").isNull(), F.lit("bad_time")))


def quarantined_requests(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Split requests into passing and quarantined ones; return the quarantined with their reason.

    All requests are written once, to ``out`` (a new folder by default), divided
    by ``reason``; passing requests have none.
    """
    out = out or work_area(spark, "quarantine-requests")
    events = posted_events(_requests(spark, tables), keep=("request_id", "received_at", "body"))
    checked = events.withColumn("event_time", parse_event_time("timestamp")) \
        .withColumn("reason", request_quarantine_reason())
    checked.write.partitionBy("reason").parquet(out)
    return spark.read.schema(checked.schema).parquet(out).where(F.col("reason").isNotNull()).select("request_id", "reason")


def registered_user_reactions(spark: SparkSession, tables: str) -> DataFrame:
    """Every registered user's reactions, favourite category, first and last reaction.

    Users who never reacted have 0 reactions and nulls.  Requests are counted
    per user and glyph before they meet the registry and the glyph lookup, so
    a load client brings one row per glyph to its join, not one per request.
    """
    per_glyph = (posted_events(_requests(spark, tables), keep=("received_at",)).where(F.col("user_id").isNotNull())
                 .groupBy("user_id", "emoji_type")
                 .agg(F.count(F.lit(1)).alias("n"), F.min("received_at").alias("first"), F.max("received_at").alias("last")))
    per_category = (classify_reactions(per_glyph, _categories(spark, tables)).groupBy("user_id", "emoji_type")
                    .agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last")))
    per_user = per_category.groupBy("user_id").agg(
        F.sum("n").alias("reactions"), F.min(F.struct(-F.col("n"), F.col("emoji_type")))["emoji_type"].alias("favourite"),
        F.min("first").alias("first_reaction"), F.max("last").alias("last_reaction"))
    return (_users(spark, tables).select("user_id").distinct().join(per_user, "user_id", "left")
            .select("user_id", F.coalesce("reactions", F.lit(0)).alias("reactions"), "favourite", "first_reaction", "last_reaction"))
