"""Event time from the time text a client sent.

Load clients send epoch seconds as a JSON number; browser pages send ISO 8601
text.  Both become a whole-second ``timestamp``; anything else is null, so it
falls in no window.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from surgeline.config import EPOCH_SECONDS_LIMIT

# Plain decimal or exponent notation, as a JSON number or its text.  Spark's
# own cast would also take padded text, "1.5d" or "Infinity"; those are junk.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Date and time joined by T, with Z or a numeric offset (+05:30, +0530 or +05);
# seconds may be left out.  Without this guard Spark would read "12:30" as today
# at 12:30 and a space-separated time as local time.
ISO_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
# The minutes of a time without seconds, which Spark's cast does not read.
NO_SECONDS = r"^(.{16})([Z+-])"


def epoch_seconds_time(text: Column) -> Column:
    """Epoch-second text floored to a whole-second timestamp, range checked.

    NaN, infinities, negative values and present-day epoch milliseconds fall
    outside ``[0, 253402300800)`` and give null.
    """
    seconds = F.when(text.rlike(NUMERIC_TEXT), text.try_cast("double"))
    in_range = (seconds >= F.lit(0)) & (seconds < F.lit(EPOCH_SECONDS_LIMIT))
    return F.when(in_range, F.timestamp_seconds(F.floor(seconds)))


def iso_time(text: Column) -> Column:
    """ISO 8601 text with a zone, truncated to the whole second."""
    full = F.when(text.rlike(NO_SECONDS), F.regexp_replace(text, NO_SECONDS, "$1:00$2")).otherwise(text)
    parsed = F.when(text.rlike(ISO_TEXT), full.try_cast("timestamp"))
    return F.timestamp_seconds(F.unix_seconds(parsed))


def parse_event_time(text: Column | str, accept_iso: bool = True) -> Column:
    """Whole-second event time of a sent time text; null when it is not one.

    ``accept_iso=False`` counts only epoch seconds, as an aggregator that casts
    the text to a number would.
    """
    text = F.col(text) if isinstance(text, str) else text
    epoch = epoch_seconds_time(text)
    return F.coalesce(epoch, iso_time(text)) if accept_iso else epoch
