from pyspark.sql import functions as F

from surgeline.operators import windows as W

T = 1704067200


def _events(spark, spec):
    """spec: list of (category, second offset from T, how many)."""
    rows = [(c, T + s) for c, s, n in spec for _ in range(n)]
    df = spark.createDataFrame(rows, "emoji_type string, sec long")
    return df.select("emoji_type", F.timestamp_seconds("sec").alias("event_time"))


def _surges(df, threshold=220):
    return sorted((r.emoji_type, int(r.window_start.timestamp()) - T, r["count"])
                  for r in W.surges(df, threshold).collect())


def test_threshold_is_strict(spark):
    df = _events(spark, [("a", 0, 201), ("b", 0, 220), ("c", 1, 221)])
    assert _surges(df) == [("c", 0, 221)]


def test_split_over_windows_or_categories_is_no_surge(spark):
    df = _events(spark, [("a", 1, 110), ("a", 2, 111), ("b", 5, 110), ("c", 5, 111)])
    assert _surges(df) == []


def test_window_edges(spark):
    df = _events(spark, [("a", 1, 1), ("a", 2, 1), ("a", 3, 1)])
    counts = W.flatten_windows(W.window_counts(df))
    got = sorted((int(r.window_start.timestamp()) - T, int(r.window_end.timestamp()) - T, r["count"])
                 for r in counts.collect())
    assert got == [(0, 2, 1), (2, 4, 2)]


def test_null_times_fall_in_no_window(spark):
    df = spark.createDataFrame([("a", None), ("a", None)], "emoji_type string, event_time timestamp")
    assert W.window_counts(df).count() == 0


def test_one_row_per_surge_whatever_its_size(spark):
    df = _events(spark, [("a", 0, 400)])
    assert _surges(df) == [("a", 0, 400)]


def test_representatives_need_a_positive_scaled_count(spark):
    df = spark.createDataFrame([("a", 0), ("b", 5), ("c", -1)], "emoji_type string, scaled_count long")
    out = df.select(F.explode(W.representatives()).alias("e"))
    assert sorted(r.e for r in out.collect()) == ["b"]


def test_scale_counts_integer_division(spark):
    df = spark.createDataFrame([(7,), (221,)], "count long")
    assert [r.scaled_count for r in W.scale_counts(df, 2).collect()] == [3, 110]
    assert [r.scaled_count for r in W.scale_counts(df).collect()] == [7, 221]


def test_raising_the_threshold_never_adds_rows(spark):
    df = _events(spark, [("a", 0, 300), ("b", 2, 250), ("c", 4, 221)])
    sizes = [len(_surges(df, t)) for t in (100, 220, 249, 250, 299, 400)]
    assert sizes == sorted(sizes, reverse=True) == [3, 3, 2, 1, 1, 0]


def _python_surges(rows, threshold):
    counts = {}
    for category, second in rows:
        if second is None:
            continue
        key = (category, second - second % 2)
        counts[key] = counts.get(key, 0) + 1
    return sorted(((c, s, n) for (c, s), n in counts.items() if n > threshold), key=repr)


def test_surges_match_a_python_count(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Made-up events: a few categories (null included), times over a few windows, some untimed.
    events = st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                                st.one_of(st.none(), st.integers(min_value=0, max_value=7))),
                      min_size=0, max_size=60)

    @settings(max_examples=15, deadline=None)
    @given(events, st.integers(min_value=0, max_value=6))
    def check(rows, threshold):
        df = spark.createDataFrame([(c, None if s is None else T + s) for c, s in rows],
                                   "emoji_type string, sec long")
        timed = df.select("emoji_type", F.timestamp_seconds("sec").alias("event_time"))
        got = sorted(((r.emoji_type, int(r.window_start.timestamp()) - T, r["count"])
                      for r in W.surges(timed, threshold).collect()), key=repr)
        assert got == _python_surges(rows, threshold)

    check()
