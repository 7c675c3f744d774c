import json

from pyspark.sql import functions as F

from surgeline.functions import codec


def test_decode_junk_gives_null_fields(spark):
    # Malformed bodies made up for the test.
    bodies = ['{bad', '[1]', 'null', '', '﻿{}', '["happy"]', 'ping', None,
              '{"user_id": "u"} junk', '{"user_id": "u"}{"user_id": "v"}', '{"user_id": "u"},{"user_id": "v"}',
              '{"user_id": "u"}] {}', "{'user_id': 'u'}", '{"user_id": "u"',
              '{"user_id": "u", "emoji_type": "x", "timestamp": 1.5, "count": 7, "extra": true}']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id int, body string")
    rows = codec.project_events(df).orderBy("request_id").collect()
    assert all(r.user_id is None and r.emoji_type is None and r.timestamp is None for r in rows[:-1])
    last = rows[-1]
    assert (last.user_id, last.emoji_type, float(last.timestamp)) == ("u", "x", 1.5)
    assert set(codec.project_events(df).columns) == {"request_id", "user_id", "emoji_type", "timestamp"}


def test_binary_values_that_are_not_utf8_decode_to_nulls(spark):
    # Deliberately corrupted bytes, made up for the test.
    values = [bytearray(b'\xff\xfe{}'), bytearray(b'{"user_id": "f\xff", "emoji_type": "happy"}'),
              bytearray('{"user_id": "zoë", "emoji_type": "happy"}'.encode())]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary")
    rows = codec.decode_events(df, keep=("i",)).orderBy("i").collect()
    assert [r.user_id for r in rows] == [None, None, "zoë"]


def test_glyph_escapes_are_decoded(spark):
    df = spark.createDataFrame([(1, '{"user_id": "u", "emoji_type": "\\ud83d\\ude04"}')], "request_id int, body string")
    assert codec.project_events(df).first().emoji_type == "\U0001F604"


def test_half_an_emoji_leaves_the_other_fields(spark):
    # A lone surrogate, made up for the test.
    df = spark.createDataFrame([(1, '{"user_id": "u", "emoji_type": "\\ud83d", "timestamp": "5"}')], "request_id int, body string")
    assert codec.project_events(df).first()[1:] == ("u", "?", "5")


def test_event_json_keeps_nulls_and_time_as_text(spark):
    df = spark.createDataFrame([("u", None, "1.5")], "user_id string, emoji_type string, timestamp string")
    value = df.select(codec.event_json().alias("v")).first().v
    assert json.loads(value) == {"user_id": "u", "emoji_type": None, "timestamp": "1.5"}
    assert list(json.loads(value)) == ["user_id", "emoji_type", "timestamp"]


def test_result_json_format_ignores_session_time_zone(spark):
    df = spark.sql("SELECT 'happy' AS emoji_type, 375L AS count, timestamp_seconds(1704067200) AS window_start, "
                   "timestamp_seconds(1704067202) AS window_end")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        value = codec.encode_results(df).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert value.key == "happy"
    assert value.value == ('{"emoji_type":"happy","count":375,"window_start":"2024-01-01T00:00:00.000Z",'
                           '"window_end":"2024-01-01T00:00:02.000Z"}')
    back = codec.decode_results(codec.encode_results(df)).first()
    assert (back.emoji_type, back["count"]) == ("happy", 375)
    assert back.window_start == df.first().window_start


def test_envelope_encodes_the_message_twice(spark):
    message = '{"emoji_type":"sad","count":221}'
    df = spark.createDataFrame([(message,)], "value string")
    row = codec.webhook_envelope(df).first()
    assert row.data == message
    assert json.loads(row.envelope) == {"data": message}


def test_subscriber_lines(spark):
    df = spark.createDataFrame([(3, 2, "{}")], "cluster_id int, subscriber_id int, value string")
    assert codec.format_subscriber_lines(df).first().line == "Subscriber 2 received message: {}"


def test_quarantine_json_object_check(spark):
    df = spark.createDataFrame([(t,) for t in ['{}', ' {"a":1}\n', '[1]', 'null', '{bad', '', '{"a":1} junk', '{}{}']], "t string")
    flags = df.select(F.coalesce(codec.is_json_object("t"), F.lit(False)).alias("ok")).collect()
    assert [r.ok for r in flags] == [True, True] + [False] * 6
