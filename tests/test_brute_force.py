"""Plans that echo sent text or approximate, checked against plain Python or exact SQL."""

import json
import math
import re
import unicodedata

import pandas as pd
import pytest

from surgeline.plans import arrival, requests, topic
from surgeline.plans import reference as R
from tests import compare

NUMERIC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _fields(text):
    """user_id, emoji_type, timestamp of one body, as plain json reads it."""
    try:
        doc = json.loads(text) if text is not None else None
    except ValueError:
        return None, None, None
    if not isinstance(doc, dict):
        return None, None, None
    return tuple(doc.get(k) for k in ("user_id", "emoji_type", "timestamp"))


def _same_text(spark_text, value):
    if value is None:
        return spark_text is None
    if isinstance(value, bool):
        return spark_text == json.dumps(value)
    if isinstance(value, (int, float)):
        return spark_text is not None and math.isclose(float(spark_text), float(value), rel_tol=1e-15)
    if isinstance(value, str):
        return spark_text == value
    return spark_text is not None and json.loads(spark_text) == value


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def bodies(tables):
    return pd.read_parquet(f"{tables}/ingest_requests.parquet")


@pytest.fixture(scope="module")
def registry(tables):
    return set(pd.read_parquet(f"{tables}/registered_users.parquet")["user_id"].dropna())


@pytest.fixture(scope="module")
def glyphs(tables):
    table = pd.read_parquet(f"{tables}/emoji_categories.parquet")
    return dict(zip(table.glyph, table.category))


def test_projected_requests_match_python_json(spark, tables, bodies):
    got = requests.projected_requests(spark, tables).toPandas().set_index("request_id")
    assert len(got) == len(bodies)
    for request_id, body in zip(bodies.request_id, bodies.body):
        user, emoji, ts = _fields(body)
        row = got.loc[request_id]
        assert _same_text(row.user_id, user) and _same_text(row.emoji_type, emoji), (request_id, body)
        assert _same_text(row.timestamp, ts), (request_id, body, row.timestamp)


def test_admission_classification_and_receipts(spark, tables, bodies, registry, glyphs):
    expected = {}
    for request_id, body in zip(bodies.request_id, bodies.body):
        user, emoji, _ = _fields(body)
        admitted = isinstance(user, str) and user in registry
        expected[request_id] = (admitted, glyphs.get(emoji, "unknown") if isinstance(emoji, str) else "unknown")
    admitted = {r.request_id for r in requests.admitted_requests(spark, tables).collect()}
    rejected = {r.request_id for r in requests.rejected_requests(spark, tables).collect()}
    assert admitted == {k for k, (ok, _) in expected.items() if ok}
    assert rejected == {k for k, (ok, _) in expected.items() if not ok}
    classified = {r.request_id: r.emoji_type for r in requests.classified_requests(spark, tables).collect()}
    assert classified == {k: cat for k, (_, cat) in expected.items()}
    for receipt in requests.request_receipts(spark, tables).collect():
        ok, category = expected[receipt.request_id]
        assert receipt.status == (200 if ok else 403)
        assert receipt.emoji_type == (category if ok else None)


def test_encoded_events_decode_back(spark, tables):
    encoded = requests.encoded_accepted_events(spark, tables).toPandas().set_index("request_id")
    accepted = requests.accepted_events(spark, tables).toPandas().set_index("request_id")
    assert set(encoded.index) == set(accepted.index)
    for request_id, value in encoded.value.items():
        doc = json.loads(value)
        assert list(doc) == ["user_id", "emoji_type", "timestamp"]
        row = accepted.loc[request_id]
        assert (doc["user_id"], doc["emoji_type"], doc["timestamp"]) == (row.user_id, row.emoji_type, row.timestamp)


def test_event_times_match_python(spark, tables):
    records = pd.read_parquet(f"{tables}/event_topic.parquet")
    got = topic.record_event_times(spark, tables).toPandas()
    got = {(p, o): t for p, o, t in zip(got.topic_partition, got.record_offset, got.event_time)}

    def expect(value):
        try:
            _, _, ts = _fields(value.decode("utf-8")) if value is not None else (None, None, None)
        except UnicodeDecodeError:
            return None
        if isinstance(ts, bool) or ts is None:
            return None
        if isinstance(ts, (int, float)) or NUMERIC.fullmatch(ts):
            number = float(ts)
            return math.floor(number) if 0 <= number < 253402300800 else None
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})", ts):
            stamp = pd.Timestamp(ts)
            return math.floor(stamp.timestamp())
        return None

    for p, o, value in zip(records.topic_partition, records.record_offset, records.record_value):
        want = expect(value)
        have = got[(p, o)]
        have = None if pd.isna(have) else int(pd.Timestamp(have).tz_localize("UTC").timestamp())
        assert have == want, (p, o, value)


def test_approximate_audience_within_five_percent(spark, tables):
    got = topic.window_audience(spark, tables).toPandas()
    exact = compare.duckdb_rows(f"""WITH {R.timed_topic_cte()}, {R._WINDOWED}
        SELECT emoji_type, window_start, count(*) AS n, count(DISTINCT user_id) AS users
        FROM windowed GROUP BY ALL""", tables)
    merged = compare.normal_rows(got, ["emoji_type", "window_start", "count", "users"])
    truth = {(e, w): (n, u) for e, w, n, u in compare.normal_rows(exact, ["emoji_type", "window_start", "n", "users"])}
    assert len(merged) == len(truth)
    for emoji, start, count, users in merged:
        n, exact_users = truth[(emoji, start)]
        assert count == n
        assert abs(users - exact_users) <= 0.05 * exact_users
        assert users >= 1 or exact_users == 0


def test_delay_percentiles_within_one_percent_rank(spark, tables):
    got = arrival.arrival_delay_percentiles(spark, tables).toPandas()
    delays = compare.duckdb_rows(f"""WITH {R.timed_topic_cte()}
        SELECT emoji_type, epoch(broker_time) - epoch(event_time) AS d FROM timed WHERE event_time IS NOT NULL""",
                                 tables)
    for row in got.itertuples():
        sample = delays[delays.emoji_type == row.emoji_type].d.sort_values().to_numpy() if row.emoji_type \
            else delays[delays.emoji_type.isna()].d.sort_values().to_numpy()
        assert row.rows == len(sample)
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            low = (sample < value - 1e-6).sum()
            high = (sample <= value + 1e-6).sum()
            target = q * len(sample)
            assert low - 0.01 * len(sample) <= target <= high + 0.01 * len(sample), (row.emoji_type, q)


def test_registry_fold_matches_python(spark, tables):
    users = pd.read_parquet(f"{tables}/registered_users.parquet")["user_id"].dropna()
    counts = users.value_counts()
    folds = {}
    for uid in counts.index:
        folds.setdefault(unicodedata.normalize("NFC", uid.strip().lower()), set()).add(uid)
    expected = set()
    for uid, n in counts.items():
        if n > 1:
            expected.add((uid, "repeated", n))
        if uid != uid.strip():
            expected.add((uid, "padded", n))
        if len(folds[unicodedata.normalize("NFC", uid.strip().lower())]) > 1:
            expected.add((uid, "lookalike", n))
    got = {(r.user_id, r.issue, r.rows) for r in requests.registry_issues(spark, tables).collect()}
    assert got == expected


def test_decoded_topic_records_match_python_json(spark, tables):
    records = pd.read_parquet(f"{tables}/event_topic.parquet")
    got = topic.decoded_records(spark, tables).toPandas()
    assert len(got) == len(records)
    got = got.groupby(["topic_partition", "record_offset"]).first()
    for p, o, value in zip(records.topic_partition, records.record_offset, records.record_value):
        try:
            text = value.decode("utf-8") if value is not None else None
        except UnicodeDecodeError:
            text = None
        user, emoji, ts = _fields(text)
        row = got.loc[(p, o)]
        assert _same_text(row.user_id, user) and _same_text(row.emoji_type, emoji), (p, o, value)
        assert _same_text(row.timestamp, ts), (p, o, value)


def test_streamed_values_are_the_topic_as_text(spark, tables):
    from surgeline.plans import jobs
    records = pd.read_parquet(f"{tables}/event_topic.parquet")
    got = jobs.streamed_topic_values(spark, tables).toPandas()
    assert len(got) == len(records)
    want = sorted((int(p), int(o), None if v is None else v.decode("utf-8", "replace"))
                  for p, o, v in zip(records.topic_partition, records.record_offset, records.record_value))
    have = sorted((int(p), int(o), v) for p, o, v in zip(got.topic_partition, got.record_offset, got.value))
    for (wp, wo, wv), (hp, ho, hv) in zip(want, have):
        assert (wp, wo) == (hp, ho)
        if wv is None or "�" not in wv:
            assert hv == wv
        else:
            assert hv is not None and "�" in hv


def test_ingest_job_outputs_equal_the_accepted_events(spark, tables):
    from surgeline.plans import jobs
    accepted = requests.accepted_events(spark, tables).toPandas()
    published = jobs.ingest_job_events(spark, tables).toPandas()
    assert compare.differences(published, accepted) == []
    trio = accepted.drop(columns="request_id")
    assert compare.differences(jobs.published_events(spark, tables).toPandas(), trio) == []
    assert compare.differences(jobs.audit_log_round_trip(spark, tables).toPandas(), trio) == []
