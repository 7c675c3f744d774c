from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from surgeline.functions.event_time import parse_event_time

T = 1704067200  # 2024-01-01 00:00:00 UTC


def _times(spark, texts, accept_iso=True):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", parse_event_time("t", accept_iso).alias("e")).orderBy("i").collect()
    return [None if r.e is None else int(r.e.timestamp()) for r in rows]


def test_epoch_seconds_floor_to_the_second(spark):
    assert _times(spark, ["1704067201.999", "1.7040672015E9", "1704067202", "0", "+1704067201"]) == \
        [T + 1, T + 1, T + 2, 0, T + 1]


def test_iso_text_with_zone_truncates(spark):
    assert _times(spark, ["2024-01-01T00:00:01.500Z", "2024-01-01T05:30:01+05:30",
                          "2024-01-01T00:00:01.999999Z"]) == [T + 1, T + 1, T + 1]


def test_shorter_iso_spellings(spark):
    assert _times(spark, ["2024-01-01T00:01Z", "2024-01-01T05:31+05:30", "2024-01-01T05:30:01+0530",
                          "2024-01-01T05:00:01+05"]) == [T + 60, T + 60, T + 1, T + 1]


def test_iso_rejected_when_not_accepted(spark):
    assert _times(spark, ["2024-01-01T00:00:01.500Z", "1704067201.5"], accept_iso=False) == [None, T + 1]


@pytest.mark.parametrize("text", ["NaN", "Infinity", "-Infinity", "1e30", "-1.5", "1704067201500", "12:30",
                                  "junk", "", None, "2024-01-01 00:00:01", "2024-01-01T00:00:01",
                                  " 1704067201", "1704067201d", "1704067201\n", "2024-01-01T00:00:01Z\n", "2024-01-01T00Z", "0x10", "253402300800"])
def test_bad_or_out_of_range_times_are_null(spark, text):
    assert _times(spark, [text]) == [None]


def test_last_accepted_second(spark):
    assert _times(spark, ["253402300799.9"]) == [253402300799]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-10.0, max_value=3e11, allow_nan=False), min_size=1, max_size=20))
def test_epoch_matches_python_floor(spark, values):
    texts = [repr(v) for v in values]
    want = [int(v // 1) if 0 <= v < 253402300800 else None for v in values]
    assert _times(spark, texts) == want


def test_iso_matches_python(spark):
    stamp = datetime(2026, 11, 14, 18, 0, 1, 500000, tzinfo=timezone.utc)
    assert _times(spark, [stamp.isoformat().replace("+00:00", "Z")]) == [int(stamp.timestamp())]
