"""Each plan against its reference SQL run by DuckDB over the same tables."""

import pytest

from surgeline.plans import arrival, delivery, requests, topic, upkeep
from surgeline.plans import reference as R
from tests import compare

PAIRS = {
    "category_window_counts": (topic.category_window_counts, R.CATEGORY_WINDOW_COUNTS),
    "threshold_surges": (topic.threshold_surges, R.THRESHOLD_SURGES),
    "scaled_window_counts": (topic.scaled_window_counts, R.SCALED_WINDOW_COUNTS),
    "surge_round_trip": (topic.surge_round_trip, R.SURGE_ROUND_TRIP),
    "surge_messages": (topic.surge_messages, R.SURGE_MESSAGES),
    "surges_epoch_only": (topic.surges_epoch_only, R.SURGES_EPOCH_ONLY),
    "deduplicated_surges": (topic.deduplicated_surges, R.DEDUPLICATED_SURGES),
    "repeated_values": (topic.repeated_values, R.REPEATED_VALUES),
    "largest_surges": (topic.largest_surges, R.LARGEST_SURGES),
    "category_summary": (topic.category_summary, R.CATEGORY_SUMMARY),
    "surge_episode_table": (topic.surge_episode_table, R.SURGE_EPISODE_TABLE),
    "surge_contributor_table": (topic.surge_contributor_table, R.SURGE_CONTRIBUTORS),
    "threshold_sweep": (topic.threshold_sweep, R.THRESHOLD_SWEEP),
    "category_minute_shares": (topic.category_minute_shares, R.CATEGORY_MINUTE_SHARES),
    "quarantined_records": (topic.quarantined_records, R.QUARANTINED_RECORDS),
    "late_arrivals": (arrival.late_arrivals, R.LATE_ARRIVALS),
    "publication_delay": (arrival.publication_delay, R.PUBLICATION_DELAY),
    "receipt_counts": (requests.receipt_counts, R.RECEIPT_COUNTS),
    "request_surges": (requests.request_surges, R.REQUEST_SURGES),
    "submissions_per_second": (requests.submissions_per_second, R.SUBMISSIONS_PER_SECOND),
    "user_peak_rates": (requests.user_peak_rates, R.USER_PEAK_RATES),
    "unregistered_user_summary": (requests.unregistered_user_summary, R.UNREGISTERED_USER_SUMMARY),
    "quarantined_requests": (requests.quarantined_requests, R.QUARANTINED_REQUESTS),
    "registry_issues": (requests.registry_issues, R.REGISTRY_ISSUES),
    "cluster_copies": (delivery.cluster_copies, R.CLUSTER_COPIES),
    "subscriber_copies": (delivery.subscriber_copies, R.SUBSCRIBER_COPIES),
    "subscriber_line_table": (delivery.subscriber_line_table, R.SUBSCRIBER_LINES),
    "webhook_envelopes": (delivery.webhook_envelopes, R.WEBHOOK_ENVELOPES),
    "feed_consistency": (delivery.feed_consistency, R.FEED_CONSISTENCY),
    "user_sessions": (topic.user_sessions, R.USER_SESSIONS),
    "archived_records": (topic.archived_records, R.ARCHIVED_RECORDS),
    "registered_user_reactions": (requests.registered_user_reactions, R.REGISTERED_USER_REACTIONS),
    "fanout_lag": (delivery.fanout_lag, R.FANOUT_LAG),
    "append_delays": (upkeep.append_delays, R.APPEND_DELAYS),
    "audience_curve": (upkeep.audience_curve, R.AUDIENCE_CURVE),
    "unknown_glyphs": (upkeep.unknown_glyphs, R.UNKNOWN_GLYPHS),
    "resent_surges": (upkeep.resent_surges, R.RESENT_SURGES),
    "archive_without_departed_users": (upkeep.archive_without_departed_users, R.ARCHIVE_WITHOUT_DEPARTED_USERS),
    "subscription_feed": (delivery.subscription_feed, R.SUBSCRIPTION_FEED),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_plan_equals_reference(spark, request, name, which):
    folder = request.getfixturevalue(which)
    plan, sql = PAIRS[name]
    got = plan(spark, folder).toPandas()
    want = compare.duckdb_rows(sql, folder)
    assert compare.differences(got, want) == []
    assert len(got) > 0 or name in {"surges_epoch_only"}
