"""JSON codecs for the three message kinds of the pipeline.

* reaction events: ``{"user_id", "emoji_type", "timestamp"}``, the time kept as
  the text the client sent;
* surge results: ``{"emoji_type", "count", "window_start", "window_end"}``,
  times in UTC ISO 8601 with milliseconds;
* webhook envelopes: ``{"data": "<message text>"}``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_FIELDS = ("user_id", "emoji_type", "timestamp")
EVENT_SCHEMA = "user_id string, emoji_type string, timestamp string"
# Event JSON as its senders' own parsers take it.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Names the element that follows a decoded text; new in every process, so no sender can put it into a text.
END_MARK = f"end_{uuid.uuid4().hex}"
RESULT_FIELDS = ("emoji_type", "count", "window_start", "window_end")
RESULT_SCHEMA = "emoji_type string, count bigint, window_start timestamp, window_end timestamp"

# Result times are written in UTC whatever the session time zone is.
RESULT_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "ignoreNullFields": "false",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(value: Column | str) -> Column:
    """Message bytes as text, or null when they are not valid UTF-8."""
    text = _col(value).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def readable_text(value: Column | str) -> Column:
    """Message bytes as text, invalid UTF-8 sequences replaced."""
    return F.make_valid_utf8(_col(value).cast("string"))


def _sole_object(text: Column | str, fields: str) -> Column:
    """An array of one element: the text's JSON object, or null when it is anything else.

    The parser ignores what follows a document, so the text is parsed as the
    first of two array elements: only a text that is one whole object leaves
    the closing mark in second place.  The lambda holds the parsed value, so
    each text is parsed once, whatever is read from it.
    """
    pair = F.from_json(F.concat(F.lit("["), _col(text), F.lit(f',{{"{END_MARK}":true}}]')),
                       f"array<struct<{fields}, {END_MARK} boolean>>", STRICT_JSON)
    return F.transform(F.array(pair), lambda p: F.when((F.size(p) == 2) & F.get(p, F.lit(1))[END_MARK],
                                                       F.get(p, F.lit(0)).dropFields(END_MARK)))


def is_json_object(text: Column | str) -> Column:
    """True when the text is one JSON object (not an array, a scalar, junk or an object followed by more)."""
    return F.get(_sole_object(text, "user_id string"), F.lit(0)).isNotNull()


def decode_object(text: Column | str, fields: str) -> Column:
    """Generator of the given fields of the text's JSON object; nulls when it is anything else."""
    return F.inline(_sole_object(text, fields))


def decode_event_fields(text: Column | str) -> Column:
    """Parse event JSON into the fixed, nullable string fields of ``EVENT_SCHEMA``.

    Missing fields and malformed input (junk, arrays, scalars, truncated
    text, text after the object, single quotes) give nulls, never an error;
    extra fields are ignored; a JSON number comes back as its text; half of a
    surrogate pair becomes ``?``.  The generator keeps filters on the fields
    from being pushed below the parse (which would parse again per condition).
    """
    return decode_object(text, EVENT_SCHEMA).alias(*EVENT_FIELDS)


def decode_events(messages: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Expand each message's JSON into ``user_id, emoji_type, timestamp``.

    ``value`` may be binary (bytes off a topic) or text; bytes that are not
    valid UTF-8 decode to null fields.  The UTF-8 check runs beside the
    parse rather than inside its input, which the generator evaluates without
    code generation.
    """
    if dict(messages.dtypes)[value] != "binary":
        return messages.select(*keep, decode_event_fields(value))
    text = F.col(value).cast("string")
    decoded = messages.select(*keep, F.is_valid_utf8(text).alias("_utf8"), decode_event_fields(text))
    return decoded.select(*keep, *[F.when(F.col("_utf8"), F.col(f)).alias(f) for f in EVENT_FIELDS])


def project_events(bodies: DataFrame, body: str = "body", keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Keep only the three event fields of posted bodies.

    Missing fields become null; a load client's ``count`` and any other field
    vanish; glyph escapes are decoded.
    """
    return decode_events(bodies, value=body, keep=keep)


def event_json(user_id: Column | str = "user_id", emoji_type: Column | str = "emoji_type",
               timestamp: Column | str = "timestamp") -> Column:
    """Compact event JSON with exactly the three keys; nulls written as null."""
    fields = F.struct(_col(user_id).alias("user_id"), _col(emoji_type).alias("emoji_type"),
                      _col(timestamp).cast("string").alias("timestamp"))
    return F.to_json(fields, {"ignoreNullFields": "false"})


def encode_events(events: DataFrame, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Serialise events as ``value`` JSON text, keeping the listed columns."""
    return events.select(*keep, event_json().alias("value"))


def result_json(emoji_type: Column | str = "emoji_type", count: Column | str = "count",
                window_start: Column | str = "window_start", window_end: Column | str = "window_end") -> Column:
    """Compact surge JSON: keys in order, times as UTC ``...T..:..:...SSSZ``."""
    fields = F.struct(_col(emoji_type).alias("emoji_type"), _col(count).alias("count"),
                      _col(window_start).alias("window_start"), _col(window_end).alias("window_end"))
    return F.to_json(fields, RESULT_JSON_OPTIONS)


def encode_results(results: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Encode surges as keyed messages: key is the category, value the JSON."""
    return results.select(*keep, F.col("emoji_type").alias("key"), result_json().alias("value"))


def decode_result_struct(text: Column | str) -> Column:
    """Parse surge JSON back into its four typed fields."""
    return F.from_json(_col(text), RESULT_SCHEMA, {"timeZone": "UTC"})


def decode_results(messages: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse surge messages into ``emoji_type, count, window_start, window_end``."""
    parsed = decode_result_struct(value)
    return messages.select(*keep, *[parsed[f].alias(f) for f in RESULT_FIELDS])


def envelope_json(data: Column | str = "value") -> Column:
    """``{"data": "<text>"}``: the message text encoded once more as a string."""
    return F.to_json(F.struct(_col(data).alias("data")), {"ignoreNullFields": "false"})


def webhook_envelope(messages: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Wrap each message for the webhook: ``data`` is the text, ``envelope`` the JSON."""
    return messages.select(*keep, F.col(value).alias("data"), envelope_json(value).alias("envelope"))


def subscriber_line(subscriber_id: Column | str = "subscriber_id", value: Column | str = "value") -> Column:
    """``Subscriber {s} received message: {value}``, without the cluster id."""
    return F.concat(F.lit("Subscriber "), _col(subscriber_id).cast("string"),
                    F.lit(" received message: "), _col(value))


def format_subscriber_lines(deliveries: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Render every delivered message as the line its subscriber prints."""
    return deliveries.select(*keep, subscriber_line().alias("line"))
