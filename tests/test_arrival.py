import random
from datetime import datetime, timezone

import pytest

from surgeline.operators.arrival import window_closings


@pytest.mark.parametrize("stretch", [7, 3600])
@pytest.mark.parametrize("delay", [0, 2, 5])
def test_closing_record_matches_a_scan_in_arrival_order(spark, stretch, delay):
    rng = random.Random(delay)
    rows = [(rng.randint(0, 60), rng.randint(0, 2), offset, None if rng.random() < 0.1 else rng.choice([1, 9]) * rng.randint(0, 40))
            for offset in range(120)]
    df = spark.createDataFrame(rows, "t long, p int, o long, s long").selectExpr("t", "p", "o", "timestamp_seconds(s) AS event_time")
    got = {int(r.window_end.timestamp()): r.closing and tuple(r.closing)
           for r in window_closings(df, delay, order=("t", "p", "o"), stretch=stretch).collect()}
    want = {}
    for end in {s // 2 * 2 + 2 for *_, s in rows if s is not None}:
        want[end] = next(((t, p, o) for t, p, o, s in sorted(rows, key=lambda r: r[:3]) if s is not None and s - delay >= end), None)
    assert got == want


def test_no_records_close_nothing(spark):
    at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    one = spark.createDataFrame([(1, 0, 0, at)], "t long, p int, o long, event_time timestamp")
    assert [r.closing for r in window_closings(one, 2, order=("t", "p", "o")).collect()] == [None]
    assert window_closings(one.limit(0), 2, order=("t", "p", "o")).count() == 0
