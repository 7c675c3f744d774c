"""Fan-out of surge messages to the cluster topics and their subscribers.

The routing tree is a small table (3 clusters of 3 subscribers by default), so
the planner broadcasts it and the messages stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cluster_routes(routes: DataFrame) -> DataFrame:
    """Distinct ``cluster_id, cluster_topic`` pairs."""
    return routes.select("cluster_id", "cluster_topic").distinct()


def fan_out_clusters(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Copy every message to every cluster topic, dropping the message key.

    Output: the message columns but ``key``, plus ``cluster_id`` and ``topic``.
    """
    clusters = cluster_routes(routes).withColumnRenamed("cluster_topic", "topic")
    body = messages.drop("key") if "key" in messages.columns else messages
    return body.crossJoin(clusters)


def fan_out_subscribers(cluster_messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Copy each cluster message unchanged to each subscriber of its cluster.

    ``cluster_messages`` carries ``cluster_id``; its ``topic`` (the cluster
    topic) is replaced by the subscriber topic.
    """
    subscribers = routes.select(
        "cluster_id", "subscriber_id", F.col("subscriber_topic").alias("_subscriber_topic")).distinct()
    body = cluster_messages.drop("topic") if "topic" in cluster_messages.columns else cluster_messages
    joined = body.join(subscribers, "cluster_id")
    return joined.withColumnRenamed("_subscriber_topic", "topic")
