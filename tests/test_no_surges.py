"""Jobs over a tables folder whose traffic never surges: empty results, no errors."""

import pytest

from surgeline.plans import delivery, jobs, topic
from surgeline.sources.tables import read_table

TABLES = ("ingest_requests", "event_topic", "registered_users", "emoji_categories", "fanout_routes")


@pytest.fixture(scope="module")
def quiet_tables(spark, data_root):
    from surgeline.config import work_area
    folder = work_area(spark, "quiet-tables")
    source = f"{data_root}/sf0.001"
    for name in TABLES:
        table = read_table(spark, source, name)
        if name in ("ingest_requests", "event_topic"):
            # A few hundred rows cannot reach 221 events in one window.
            table = table.orderBy(table.columns[0], table.columns[1]).limit(200)
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("plan", [jobs.appended_surges, jobs.partitioned_feeds, jobs.end_to_end_feeds,
                                  jobs.cluster_publication, jobs.subscriber_relay, jobs.printed_feeds,
                                  jobs.earliest_results, jobs.running_surge_view, jobs.console_totals])
def test_streaming_jobs_without_surges(spark, quiet_tables, plan):
    rows = plan(spark, quiet_tables).collect()
    if plan is jobs.console_totals:
        assert [(r.rows, r.total) for r in rows] == [(0, 0)]
    else:
        assert rows == []


def test_batch_and_stream_agree_on_quiet_tables(spark, quiet_tables):
    assert topic.threshold_surges(spark, quiet_tables).count() == 0
    streamed = jobs.streamed_topic_values(spark, quiet_tables)
    assert streamed.count() == read_table(spark, quiet_tables, "event_topic").count()


def test_feed_check_names_every_feed_without_surges(spark, quiet_tables):
    rows = delivery.feed_consistency(spark, quiet_tables).collect()
    assert len(rows) == 9 and all((r.messages, r.missing, r.extra) == (0, 0, 0) for r in rows)


def always_ok(body: str) -> int:
    return 200


def test_webhook_without_surges(spark, quiet_tables):
    assert jobs.webhook_deliveries(spark, quiet_tables, always_ok).collect() == []
