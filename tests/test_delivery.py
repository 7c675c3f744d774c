import json

import pytest

from surgeline.operators.fanout import fan_out_clusters, fan_out_subscribers
from surgeline.plans.delivery import feed_check, feed_consistency, surge_message_rows
from surgeline.sources.feeds import write_feed
from surgeline.streaming.broadcast import deliver_webhook

ROUTES = [(c, f"forward_to_cluster{c}_topic", s, f"cluster{c}_subscriber{s}_topic", c == 3 and s == 3)
          for c in (1, 2, 3) for s in (1, 2, 3)]


@pytest.fixture(scope="module")
def routes(spark):
    return spark.createDataFrame(ROUTES, "cluster_id int, cluster_topic string, subscriber_id int, "
                                         "subscriber_topic string, calls_webhook boolean")


@pytest.fixture(scope="module")
def messages(spark):
    rows = [("happy", '{"emoji_type":"happy","count":221}'), ("sad", '{"emoji_type":"sad","count":300}')]
    return spark.createDataFrame(rows, "key string, value string")


class ScriptedEndpoint:
    """Made-up endpoint for the test: the status is chosen by the message."""

    def __call__(self, body: str) -> int:
        data = json.loads(body)["data"]
        if '"sad"' in data:
            return 500
        if '"boom"' in data:
            raise ConnectionError("refused")
        return 200


def test_deliveries_record_every_status_without_retry(spark):
    rows = [('{"emoji_type":"happy"}',), ('{"emoji_type":"sad"}',), ('{"emoji_type":"boom"}',)]
    feed = spark.createDataFrame(rows, "value string")
    got = {json.loads(r.data)["emoji_type"]: r for r in deliver_webhook(feed, ScriptedEndpoint()).collect()}
    assert (got["happy"].status, got["happy"].delivered, got["happy"].error) == (200, True, None)
    assert (got["sad"].status, got["sad"].delivered) == (500, False)
    assert got["boom"].status is None and not got["boom"].delivered and "refused" in got["boom"].error
    assert len(got) == 3


def test_three_cluster_copies_without_key(messages, routes):
    copies = fan_out_clusters(messages, routes)
    assert "key" not in copies.columns
    assert copies.count() == 6
    assert {r.topic for r in copies.collect()} == {f"forward_to_cluster{c}_topic" for c in (1, 2, 3)}


def test_nine_subscriber_copies_unchanged(messages, routes):
    copies = fan_out_subscribers(fan_out_clusters(messages, routes), routes).collect()
    assert len(copies) == 18
    per_topic = {}
    for row in copies:
        per_topic.setdefault(row.topic, set()).add(row.value)
        assert row.topic == f"cluster{row.cluster_id}_subscriber{row.subscriber_id}_topic"
    assert len(per_topic) == 9
    assert all(values == {m.value for m in messages.collect()} for values in per_topic.values())


def test_written_feeds_are_checked(spark, tables, scratch):
    messages = [r.value for r in surge_message_rows(spark, tables).collect()]
    rows = [(t, m) for *_, t, _ in ROUTES for m in messages] + [(ROUTES[0][3], messages[0])]
    rows.remove((ROUTES[1][3], messages[0]))
    write_feed(spark.createDataFrame(rows, "topic string, value string"), scratch)
    got = {r.subscriber_topic: (r.messages, r.missing, r.extra) for r in feed_consistency(spark, tables, scratch).collect()}
    n = len(messages)
    assert got == {t: (n, 0, 0) for *_, t, _ in ROUTES} | {ROUTES[0][3]: (n + 1, 0, 1), ROUTES[1][3]: (n - 1, 1, 0)}


def test_feed_check_reports_missing_and_extra(spark):
    expected = spark.createDataFrame([("t1", "a"), ("t1", "b"), ("t2", "a"), ("t2", "b")], "topic string, value string")
    delivered = spark.createDataFrame([("t1", "a"), ("t1", "b"), ("t2", "a"), ("t2", "a"), ("t2", "z")],
                                      "topic string, value string")
    got = {r.subscriber_topic: (r.messages, r.missing, r.extra) for r in feed_check(delivered, expected).collect()}
    assert got == {"t1": (2, 0, 0), "t2": (3, 1, 2)}
