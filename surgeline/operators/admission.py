"""Admission of posted reactions against the user registry.

The match is exact: case, white space and Unicode form all count, and a null
user id is never registered.  Registry repeats never duplicate an event.
Joins are left to the planner: with adaptive execution a registry that turns
out small is broadcast, and a hot user id on a shuffled join is split by the
skew-join rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgeline.config import ACCEPTED_MESSAGE, ACCEPTED_STATUS, REFUSED_MESSAGE, REFUSED_STATUS
from surgeline.operators.lookups import category_of, glyph_lookup


def registry_ids(users: DataFrame) -> DataFrame:
    """The registered ids, one column ``user_id``."""
    return users.select("user_id").where(F.col("user_id").isNotNull())


def admit_users(events: DataFrame, users: DataFrame, spread: int = 1) -> DataFrame:
    """Keep events whose ``user_id`` is registered (a semi join: no duplicates).

    A batch join splits a hot user by itself; a stream's joins can't.  ``spread``
    deals each user's events out over so many keys instead, and repeats the
    registry for each of them, so no task gets all events of one user.
    """
    known = registry_ids(users)
    if spread == 1:
        return events.join(known, "user_id", "left_semi").select(*events.columns)
    dealt = events.withColumn("_share", F.pmod(F.xxhash64(*events.columns), F.lit(spread)).cast("int"))
    shares = known.select("user_id", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("_share"))
    return dealt.join(shares, ["user_id", "_share"], "left_semi").select(*events.columns)


def reject_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """The complement of ``admit_users``; null user ids are rejected."""
    return events.join(registry_ids(users), "user_id", "left_anti").select(*events.columns)


def flag_registered(events: DataFrame, users: DataFrame, flag: str = "registered") -> DataFrame:
    """Add a boolean ``flag``: whether the event's user is registered."""
    known = registry_ids(users).distinct().withColumn(flag, F.lit(True))
    joined = events.join(known, "user_id", "left")
    return joined.select(*events.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag))


def ingest_receipts(events: DataFrame, users: DataFrame, categories: DataFrame,
                    request_id: str = "request_id") -> DataFrame:
    """One receipt per posted request.

    Registered users get status 200, ``Emoji received`` and the classified
    event; everyone else gets 403, ``User not found`` and null event fields.
    """
    flagged = flag_registered(events, users, "_registered").join(
        glyph_lookup(categories), F.col("emoji_type") == F.col("_glyph"), "left")
    ok = F.col("_registered")
    return flagged.select(
        request_id,
        F.when(ok, F.lit(ACCEPTED_STATUS)).otherwise(F.lit(REFUSED_STATUS)).cast("int").alias("status"),
        F.when(ok, F.lit(ACCEPTED_MESSAGE)).otherwise(F.lit(REFUSED_MESSAGE)).alias("message"),
        F.when(ok, F.col("user_id")).alias("user_id"),
        F.when(ok, category_of()).alias("emoji_type"),
        F.when(ok, F.col("timestamp")).alias("timestamp"),
    )
