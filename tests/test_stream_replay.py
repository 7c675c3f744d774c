"""Replays of staged deliveries through the watermarked surge stream.

Each step adds one file of made-up events and runs the queries with
availableNow on the same checkpoints; window and delay are 2 s and the
threshold is 2, so a handful of events make a surge.
"""

from pyspark.sql import Window
from pyspark.sql import functions as F

from surgeline.streaming import runner
from surgeline.streaming.aggregator import SurgeSettings, start_running_view, surge_stream

T = 1704067200
SCHEMA = "emoji_type string, event_time timestamp"
STEPS = [
    ["a@0", "a@1", "a@1", "b@0", "b@1"],
    ["a@3"],
    ["a@1"],
    ["a@4"],
    ["a@0", "b@1", "a@2", "a@3"],
    ["z@60"],
]
APPENDED = [set(), set(), set(), {("a", 0, 4)}, set(), {("a", 2, 3)}]
UPDATED = [{("a", 0, 3)}, set(), {("a", 0, 4)}, set(), {("a", 2, 3)}, set()]


def _stage(spark, folder, events):
    rows = [(e.split("@")[0], T + int(e.split("@")[1])) for e in events]
    spark.createDataFrame(rows, "emoji_type string, sec long") \
        .select("emoji_type", F.timestamp_seconds("sec").alias("event_time")) \
        .coalesce(1).write.mode("append").parquet(folder)


def _triples(df):
    return {(r.emoji_type, int(r.window_start.timestamp()) - T, r["count"]) for r in df.collect()}


def test_append_and_update_replay(spark, scratch):
    settings = SurgeSettings(threshold=2)
    source = f"{scratch}/source"
    seen_append, seen_update = set(), []
    for step, events in enumerate(STEPS):
        _stage(spark, source, events)
        stream = spark.readStream.schema(SCHEMA).parquet(source)
        appended = surge_stream(stream, settings=settings)
        writer = appended.writeStream.outputMode("append").format("parquet").option("path", f"{scratch}/append")
        runner.await_done(runner.start(writer, f"{scratch}/append-checkpoint"))
        view = start_running_view(surge_stream(spark.readStream.schema(SCHEMA).parquet(source), settings=settings),
                                  f"{scratch}/update", f"{scratch}/update-checkpoint", trigger=None)
        runner.await_done(view)

        now_append = _triples(spark.read.parquet(f"{scratch}/append"))
        assert now_append - seen_append == APPENDED[step], f"append output after step {step + 1}"
        seen_append = now_append

        batches = spark.read.parquet(f"{scratch}/update") if step or UPDATED[0] else None
        rows = [(r.emoji_type, int(r.window_start.timestamp()) - T, r["count"], r.batch)
                for r in batches.collect()]
        new = {(e, s, c) for e, s, c, b in rows if b not in seen_update}
        assert new == UPDATED[step], f"update output after step {step + 1}"
        seen_update = sorted({b for *_, b in rows})


def test_throttled_topic_loses_no_surge(spark, tables, scratch):
    from surgeline.plans.topic import threshold_surges
    from surgeline.sources.tables import read_table
    from surgeline.streaming.aggregator import run_aggregator

    topic = read_table(spark, tables, "event_topic")
    quarters = topic.withColumn("quarter", F.ntile(4).over(Window.orderBy("broker_time")))
    for quarter in range(1, 5):  # one file after another, in broker order
        quarters.where(F.col("quarter") == quarter).drop("quarter").coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
    stream = spark.readStream.schema(topic.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/topic")
    paths = run_aggregator(spark, stream, f"{scratch}/job", trigger=None, running_view=False)
    published = spark.read.parquet(paths["results"]).selectExpr("key", "get_json_object(value, '$.count') n")
    wanted = threshold_surges(spark, tables).selectExpr("emoji_type", "cast(count as string)")
    assert sorted(map(tuple, published.collect())) == sorted(map(tuple, wanted.collect()))


def _add_topic_records(spark, folder, events, first_offset):
    rows = [(0, first_offset + i, None if e is None else bytearray(e.encode())) for i, e in enumerate(events)]
    spark.createDataFrame(rows, "topic_partition int, record_offset long, record_value binary") \
        .coalesce(1).write.mode("append").parquet(folder)


def test_events_decoded_once_give_the_same_surges(spark, scratch):
    from surgeline.streaming.aggregator import run_aggregator

    # Made-up records, some of them deliberately corrupted.
    happy, unnamed = f'{{"user_id": "u", "emoji_type": "happy", "timestamp": {T}}}', f'{{"emoji_type": null, "timestamp": "{T + 1}"}}'
    deliveries = [[happy, happy, None, "junk", f"{happy} junk", unnamed, '{"emoji_type": "happy", "timestamp": "soon"}'],
                  [happy, unnamed, unnamed, '{"emoji_type": "sad", "timestamp": "2024-01-01T00:00:01.5Z"}']]
    found = {}
    for once in (False, True):
        work = f"{scratch}/once-{once}"
        for number, events in enumerate(deliveries, 1):  # the second run resumes the first one's checkpoints
            _add_topic_records(spark, f"{work}/topic", events, 10 * number)
            topic = spark.readStream.schema("topic_partition int, record_offset long, record_value binary").parquet(f"{work}/topic")
            paths = run_aggregator(spark, topic, f"{work}/job", SurgeSettings(threshold=2), trigger=None,
                                   close_at_end=number == len(deliveries), decode_once=once)
        found[once] = sorted((r.key or "", r.value) for r in spark.read.parquet(paths["results"]).collect())
    assert [key for key, _ in found[True]] == ["", "happy"]
    assert found[True] == found[False]
    decoded = spark.read.parquet(f"{scratch}/once-True/job/events")
    assert decoded.count() == sum(map(len, deliveries))
    assert decoded.columns == ["emoji_type", "event_time"]


def test_console_prints_the_view_counted_once(spark, scratch, monkeypatch):
    from surgeline.plans import jobs

    # Made-up records; 221 of one category are a surge, 220 are none.
    made = [f'{{"emoji_type": {name}, "timestamp": {T}}}' for name, n in [('"happy"', 221), ("null", 222), ('"sad"', 220)] for _ in range(n)]
    _add_topic_records(spark, f"{scratch}/event_topic.parquet", [*made, None], 0)
    read, printed = [], []
    stream, show = jobs.stream_table, jobs._print_surges
    monkeypatch.setattr(jobs, "stream_table", lambda *a, **k: read.append(a[2]) or stream(*a, **k))
    monkeypatch.setattr(jobs, "_print_surges", lambda *a: printed.append(show(*a)) or printed[-1])
    rows = jobs.console_surge_view(spark, scratch).collect()
    assert sorted((r.emoji_type or "", r["count"]) for r in rows) == [("", 222), ("happy", 221)]
    assert printed == [(2, 443)]
    assert read == ["event_topic"]
