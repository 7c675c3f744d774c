"""Reference SQL (DuckDB dialect) for the plans whose result SQL can state.

Each constant computes the same rows as the plan it is named after, over the
tables registered as views under their own names; the tests run both and
compare.  Plans that echo a sent time text are left out, since DuckDB
re-spells some JSON numbers (``9e+99`` becomes ``9e99``).  The common table
expressions below decode records, take the event time and count windows
with the pipeline's rules, written independently of the DataFrame code.
"""

# Decode topic records: UTF-8, then a JSON object, else null fields; then the
# event time: epoch seconds in [0, 253402300800) floored, or ISO 8601 text
# with T and a zone, truncated to the second.
_NUMERIC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)"


def _event_time(ts: str, accept_iso: bool = True) -> str:
    epoch = (f"WHEN regexp_full_match({ts}, '{_NUMERIC}') AND try_cast({ts} AS DOUBLE) >= 0 "
             f"AND try_cast({ts} AS DOUBLE) < 253402300800 THEN to_timestamp(floor(try_cast({ts} AS DOUBLE)))")
    iso = f"WHEN regexp_full_match({ts}, '{_ISO}') THEN date_trunc('second', try_cast({ts} AS TIMESTAMPTZ))"
    return f"CASE {epoch} {iso if accept_iso else ''} END"


def _fields(source: str, text: str, keep: str) -> str:
    return f"""
  SELECT {keep},
         json_extract_string(j, '$.user_id') AS user_id,
         json_extract_string(j, '$.emoji_type') AS emoji_type,
         json_extract_string(j, '$.timestamp') AS ts
  FROM (SELECT *, CASE WHEN json_type(try_cast({text} AS JSON)) = 'OBJECT'
                       THEN try_cast({text} AS JSON) END AS j FROM {source})"""


def timed_topic_cte(source: str = "event_topic", accept_iso: bool = True) -> str:
    keep = "topic_partition, record_offset, broker_time, record_value"
    return f"""timed AS (
  SELECT *, {_event_time('ts', accept_iso)} AS event_time FROM ({_fields(source, 'try(decode(record_value))', keep)})
)"""


_WINDOWED = """windowed AS (
  SELECT *, to_timestamp(floor(epoch(event_time) / 2) * 2) AS window_start,
            to_timestamp(floor(epoch(event_time) / 2) * 2 + 2) AS window_end
  FROM timed WHERE event_time IS NOT NULL
)"""

_COUNTS = """counts AS (
  SELECT emoji_type, window_start, window_end, count(*) AS "count" FROM windowed GROUP BY ALL
)"""

_SURGES = """surges AS (SELECT * FROM counts WHERE "count" > 220)"""

TOPIC_SURGES = f"WITH {timed_topic_cte()}, {_WINDOWED}, {_COUNTS}, {_SURGES}"

CATEGORY_WINDOW_COUNTS = f"WITH {timed_topic_cte()}, {_WINDOWED}, {_COUNTS} SELECT * FROM counts"

THRESHOLD_SURGES = f"{TOPIC_SURGES} SELECT emoji_type, window_start, window_end, \"count\" FROM surges"

SCALED_WINDOW_COUNTS = (f"WITH {timed_topic_cte()}, {_WINDOWED}, {_COUNTS} "
                        "SELECT *, \"count\" AS scaled_count FROM counts")

SURGE_ROUND_TRIP = f"{TOPIC_SURGES} SELECT emoji_type, \"count\", window_start, window_end FROM surges"

_RESULT_JSON = """'{"emoji_type":' || coalesce(to_json(emoji_type)::VARCHAR, 'null')
      || ',"count":' || "count"
      || ',"window_start":"' || strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ')
      || '","window_end":"' || strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') || '"}'"""

SURGE_MESSAGES = f"{TOPIC_SURGES} SELECT emoji_type AS key, {_RESULT_JSON} AS value FROM surges"

SURGES_EPOCH_ONLY = (f"WITH {timed_topic_cte(accept_iso=False)}, {_WINDOWED}, {_COUNTS}, {_SURGES} "
                     "SELECT emoji_type, \"count\", window_start, window_end FROM surges")

DEDUPLICATED_SURGES = (f"WITH {timed_topic_cte('(SELECT DISTINCT record_value, NULL::INT AS topic_partition, NULL::BIGINT AS record_offset, NULL::TIMESTAMPTZ AS broker_time FROM event_topic)')}, "
                       f"{_WINDOWED}, {_COUNTS}, {_SURGES} SELECT emoji_type, \"count\", window_start, window_end FROM surges")

REPEATED_VALUES = """
SELECT record_value, count(*) AS records, min(broker_time) AS first_broker_time, max(broker_time) AS last_broker_time
FROM (SELECT DISTINCT ON (topic_partition, record_offset) topic_partition, record_offset, broker_time, record_value
      FROM event_topic)
WHERE record_value IS NOT NULL GROUP BY record_value HAVING count(*) >= 2"""

LARGEST_SURGES = f"""{TOPIC_SURGES}
SELECT CAST(row_number() OVER (ORDER BY "count" DESC, window_start, emoji_type) AS INTEGER) AS rank,
       emoji_type, window_start, window_end, "count"
FROM surges ORDER BY "count" DESC, window_start, emoji_type LIMIT 10"""

CATEGORY_SUMMARY = f"""WITH {timed_topic_cte()}
SELECT emoji_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM timed WHERE event_time IS NOT NULL GROUP BY emoji_type"""

SURGE_EPISODE_TABLE = f"""{TOPIC_SURGES}, runs AS (
  SELECT *, floor(epoch(window_start) / 2) - row_number() OVER (PARTITION BY emoji_type ORDER BY window_start) AS run
  FROM surges
)
SELECT emoji_type, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS windows,
       sum("count") AS total, max("count") AS peak
FROM runs GROUP BY emoji_type, run"""

SURGE_CONTRIBUTORS = f"""{TOPIC_SURGES}, per_user AS (
  SELECT emoji_type, window_start, user_id, count(*) AS n FROM windowed GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY emoji_type, window_start
                               ORDER BY n DESC, user_id COLLATE "binary") AS place
  FROM per_user WHERE user_id IS NOT NULL
)
SELECT s.emoji_type, s.window_start, s."count",
       (SELECT count(*) FROM per_user p WHERE p.emoji_type IS NOT DISTINCT FROM s.emoji_type
          AND p.window_start = s.window_start AND p.user_id IS NOT NULL) AS users,
       r.user_id AS top_user, r.n AS top_rows
FROM surges s LEFT JOIN ranked r
  ON r.emoji_type IS NOT DISTINCT FROM s.emoji_type AND r.window_start = s.window_start AND r.place = 1"""

THRESHOLD_SWEEP = f"""WITH {timed_topic_cte()}, {_WINDOWED}, {_COUNTS}
SELECT CAST(t AS INTEGER) AS threshold, count(c."count") FILTER (WHERE c."count" > t) AS surges
FROM (VALUES (100), (150), (200), (220), (250), (300), (400)) v(t), counts c GROUP BY t"""

CATEGORY_MINUTE_SHARES = f"""WITH {timed_topic_cte()}, counts AS (
  SELECT date_trunc('minute', event_time) AS minute_start, emoji_type, count(*) AS events
  FROM timed WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT *, events / sum(events) OVER (PARTITION BY minute_start) AS share FROM counts"""

_ARRIVALS = """arrivals AS (
  SELECT *, max(epoch(event_time)) OVER (ORDER BY broker_time, topic_partition, record_offset
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM timed
)"""

LATE_ARRIVALS = f"""WITH {timed_topic_cte()}, {_ARRIVALS}
SELECT emoji_type, to_timestamp(floor(epoch(event_time) / 2) * 2) AS window_start,
       count(*) FILTER (WHERE NOT coalesce(floor(epoch(event_time) / 2) * 2 + 2 <= prior_max - 2, false)) AS on_time,
       count(*) FILTER (WHERE coalesce(floor(epoch(event_time) / 2) * 2 + 2 <= prior_max - 2, false)) AS late
FROM arrivals WHERE event_time IS NOT NULL GROUP BY ALL"""

PUBLICATION_DELAY = f"""{TOPIC_SURGES}, {_ARRIVALS}, running AS (
  SELECT broker_time, greatest(prior_max, epoch(event_time)) AS reached,
         row_number() OVER (ORDER BY broker_time, topic_partition, record_offset) AS pos
  FROM arrivals
), closing AS (
  SELECT s.emoji_type, s.window_start, s.window_end,
         (SELECT r.broker_time FROM running r WHERE r.reached >= epoch(s.window_end) + 2 ORDER BY r.pos LIMIT 1)
           AS closed_at
  FROM surges s
)
SELECT *, epoch(closed_at) - epoch(window_end) AS delay_seconds FROM closing"""

# Requests: decode bodies, admit exactly, classify, time.
REQUESTS_CTE = f"""requests AS (
  SELECT *, {_event_time('ts')} AS event_time
  FROM ({_fields('ingest_requests', 'body', 'request_id, received_at, body')})
), registry AS (
  SELECT DISTINCT user_id FROM registered_users WHERE user_id IS NOT NULL
), flagged AS (
  SELECT r.*, g.user_id IS NOT NULL AS registered,
         coalesce((SELECT min(category) FROM emoji_categories c WHERE c.glyph = r.emoji_type), 'unknown') AS category
  FROM requests r LEFT JOIN registry g ON g.user_id = r.user_id
)"""

RECEIPT_COUNTS = f"""WITH {REQUESTS_CTE}
SELECT CAST(CASE WHEN registered THEN 200 ELSE 403 END AS INTEGER) AS status, count(*) AS requests
FROM flagged GROUP BY 1"""

REQUEST_SURGES = f"""WITH {REQUESTS_CTE}
SELECT category AS emoji_type, count(*) AS "count",
       to_timestamp(floor(epoch(event_time) / 2) * 2) AS window_start,
       to_timestamp(floor(epoch(event_time) / 2) * 2 + 2) AS window_end
FROM flagged WHERE registered AND event_time IS NOT NULL GROUP BY ALL HAVING count(*) > 220"""

SUBMISSIONS_PER_SECOND = f"""WITH {REQUESTS_CTE}
SELECT user_id, event_time AS window_start, event_time + INTERVAL 1 SECOND AS window_end, count(*) AS "count"
FROM requests WHERE event_time IS NOT NULL GROUP BY ALL"""

USER_PEAK_RATES = f"""WITH {REQUESTS_CTE}
SELECT user_id, sum(n) AS requests, count(*) AS active_seconds, max(n) AS peak_per_second
FROM (SELECT user_id, event_time, count(*) AS n FROM requests
      WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL)
GROUP BY user_id"""

UNREGISTERED_USER_SUMMARY = f"""WITH {REQUESTS_CTE}
SELECT user_id, count(*) AS requests, min(received_at) AS first_received, max(received_at) AS last_received
FROM flagged WHERE NOT registered GROUP BY user_id"""

QUARANTINED_REQUESTS = f"""WITH {REQUESTS_CTE}
SELECT request_id, CASE
    WHEN json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
    WHEN user_id IS NULL OR user_id = '' THEN 'no_user'
    WHEN event_time IS NULL THEN 'bad_time' END AS reason
FROM requests WHERE reason IS NOT NULL"""

QUARANTINED_RECORDS = f"""WITH {timed_topic_cte()}
SELECT topic_partition, record_offset, CASE
    WHEN json_type(try_cast(try(decode(record_value)) AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'undecodable'
    WHEN event_time IS NULL THEN 'no_time' END AS reason
FROM timed WHERE reason IS NOT NULL"""

REGISTRY_ISSUES = r"""
WITH ids AS (
  SELECT user_id, count(*) AS n FROM registered_users WHERE user_id IS NOT NULL GROUP BY user_id
), folded AS (
  SELECT *, count(*) OVER (PARTITION BY nfc_normalize(lower(regexp_replace(user_id, '^\s+|\s+$', '', 'g')))) AS twins
  FROM ids
)
SELECT user_id, 'repeated' AS issue, n AS "rows" FROM folded WHERE n > 1
UNION ALL SELECT user_id, 'padded', n FROM folded WHERE regexp_matches(user_id, '^\s|\s$')
UNION ALL SELECT user_id, 'lookalike', n FROM folded WHERE twins > 1"""

# Fan-out of surge messages.
_MESSAGES = f"""messages AS (SELECT emoji_type, window_start, window_end, "count", {_RESULT_JSON} AS value FROM surges)"""

CLUSTER_COPIES = f"""{TOPIC_SURGES}, {_MESSAGES}
SELECT c.cluster_id, c.cluster_topic AS topic, m.emoji_type, m.window_start, m.value
FROM messages m CROSS JOIN (SELECT DISTINCT cluster_id, cluster_topic FROM fanout_routes) c"""

SUBSCRIBER_COPIES = f"""{TOPIC_SURGES}, {_MESSAGES}
SELECT r.cluster_id, r.subscriber_id, r.subscriber_topic AS topic, m.emoji_type, m.window_start, m.value
FROM messages m CROSS JOIN (SELECT DISTINCT cluster_id, subscriber_id, subscriber_topic FROM fanout_routes) r"""

SUBSCRIBER_LINES = f"""{TOPIC_SURGES}, {_MESSAGES}
SELECT r.cluster_id, r.subscriber_id, m.emoji_type, m.window_start,
       'Subscriber ' || r.subscriber_id || ' received message: ' || m.value AS line
FROM messages m CROSS JOIN (SELECT DISTINCT cluster_id, subscriber_id FROM fanout_routes) r"""

WEBHOOK_ENVELOPES = f"""{TOPIC_SURGES}, {_MESSAGES}
SELECT m.emoji_type, m.window_start, m.value AS data, to_json({{'data': m.value}})::VARCHAR AS envelope
FROM messages m WHERE EXISTS (SELECT 1 FROM fanout_routes WHERE calls_webhook)"""

# Streamed in one delivery that its end closes, the stream jobs give the
# batch results.
PUBLISHED_SURGES = SURGE_ROUND_TRIP
CONSOLE_TOTALS = f"{TOPIC_SURGES} SELECT count(*) AS \"rows\", coalesce(sum(\"count\"), 0) AS total FROM surges"
CLUSTER_PUBLICATION = f"""{TOPIC_SURGES}, {_MESSAGES}
SELECT c.cluster_topic, m.emoji_type, m.window_start, m.value
FROM messages m CROSS JOIN (SELECT DISTINCT cluster_id, cluster_topic FROM fanout_routes) c"""
SUBSCRIBER_RELAY = f"""{TOPIC_SURGES}, {_MESSAGES}
SELECT r.subscriber_topic, r.cluster_id, r.subscriber_id, m.emoji_type, m.window_start, m.value
FROM messages m CROSS JOIN (SELECT DISTINCT cluster_id, subscriber_id, subscriber_topic FROM fanout_routes) r"""
PRINTED_FEEDS = f"""{TOPIC_SURGES}, {_MESSAGES}
SELECT r.subscriber_topic, m.emoji_type, m.window_start,
       'Subscriber ' || r.subscriber_id || ' received message: ' || m.value AS line
FROM messages m CROSS JOIN (SELECT DISTINCT subscriber_id, subscriber_topic FROM fanout_routes) r"""
PARTITIONED_FEEDS = f"""{TOPIC_SURGES}, {_MESSAGES}
SELECT r.subscriber_topic AS topic, m.emoji_type, m.window_start, m.value
FROM messages m CROSS JOIN (SELECT DISTINCT subscriber_topic FROM fanout_routes) r"""
SUBSCRIPTION_FEED = f"""{TOPIC_SURGES}, {_MESSAGES}
SELECT 'cluster3_subscriber3_topic' AS topic, value FROM messages"""
FEED_CONSISTENCY = f"""{TOPIC_SURGES}
SELECT DISTINCT subscriber_topic, (SELECT count(*) FROM surges) AS messages, 0::BIGINT AS missing,
       0::BIGINT AS extra FROM fanout_routes"""
END_TO_END_FEEDS = f"""WITH {REQUESTS_CTE}, surges AS (
  SELECT category AS emoji_type, count(*) AS "count",
         to_timestamp(floor(epoch(event_time) / 2) * 2) AS window_start,
         to_timestamp(floor(epoch(event_time) / 2) * 2 + 2) AS window_end
  FROM flagged WHERE registered AND event_time IS NOT NULL GROUP BY ALL HAVING count(*) > 220
)
SELECT r.subscriber_topic, s.emoji_type, s."count", s.window_start, s.window_end
FROM surges s CROSS JOIN (SELECT DISTINCT subscriber_topic FROM fanout_routes) r"""

# Two deliveries split at 19:30 broker time: after the first, the watermark
# is its largest event time minus 2 s; second-delivery rows of windows that
# end at or before it are dropped.
_DELIVERED = f"""{timed_topic_cte()}, {_WINDOWED}, marked AS (
  SELECT *, broker_time < TIMESTAMPTZ '2026-11-14 19:30:00+00' AS first_delivery FROM windowed
), watermark AS (
  SELECT max(epoch(event_time)) - 2 AS w FROM marked WHERE first_delivery
), counted AS (
  SELECT emoji_type, window_start, window_end, count(*) AS "count" FROM marked
  WHERE first_delivery OR (SELECT w FROM watermark) IS NULL OR epoch(window_end) > (SELECT w FROM watermark)
  GROUP BY ALL
)"""
LATE_DROPPED_COUNTS = f"WITH {_DELIVERED} SELECT * FROM counted"
RESTARTED_SURGES = (f"WITH {_DELIVERED} SELECT emoji_type, \"count\", window_start, window_end "
                    "FROM counted WHERE \"count\" > 220")

USER_SESSIONS = f"""WITH {timed_topic_cte()}, marked AS (
  SELECT user_id, event_time, coalesce(epoch(event_time) - lag(epoch(event_time)) OVER w >= 600, false)::INT AS fresh
  FROM timed WHERE user_id IS NOT NULL AND event_time IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
), numbered AS (
  SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM marked
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events
FROM numbered GROUP BY user_id, visit"""

ARCHIVED_RECORDS = f"""WITH {timed_topic_cte()}
SELECT DISTINCT topic_partition, record_offset, broker_time, user_id, emoji_type, event_time
FROM timed WHERE event_time IS NOT NULL"""

REGISTERED_USER_REACTIONS = f"""WITH posted AS ({_fields('ingest_requests', 'body', 'received_at')}),
named AS (
  SELECT user_id, received_at, coalesce(category, 'unknown') AS category FROM posted LEFT JOIN emoji_categories ON glyph = emoji_type
), per_category AS (
  SELECT user_id, category, count(*) AS n, min(received_at) AS a, max(received_at) AS b FROM named GROUP BY ALL
), per_user AS (
  SELECT user_id, sum(n)::BIGINT AS reactions, first(category ORDER BY n DESC, category) AS favourite,
         min(a) AS first_reaction, max(b) AS last_reaction FROM per_category GROUP BY user_id
)
SELECT user_id, coalesce(reactions, 0) AS reactions, favourite, first_reaction, last_reaction
FROM (SELECT DISTINCT user_id FROM registered_users) LEFT JOIN per_user USING (user_id)"""


def _surges_named_in(source: str, text: str, at: str, keep: str = "") -> str:
    return f"""(SELECT {keep} json_extract_string(j, '$.emoji_type') AS emoji_type,
         json_extract_string(j, '$.window_start') AS window_start, min({at}) AS {at}
  FROM (SELECT *, try_cast({text} AS JSON) AS j FROM {source})
  WHERE json_type(j) = 'OBJECT' GROUP BY ALL HAVING emoji_type IS NOT NULL AND window_start IS NOT NULL)"""


FANOUT_LAG = f"""WITH published AS {_surges_named_in('surge_topic', 'try(decode(record_value))', 'broker_time')},
received AS {_surges_named_in('feed_deliveries', 'message', 'delivered_at', 'subscriber_topic,')},
lags AS (
  SELECT subscriber_topic, (epoch_us(delivered_at) - epoch_us(broker_time)) / 1e6 AS lag
  FROM received JOIN published USING (emoji_type, window_start)
)
SELECT subscriber_topic, count(lag) AS delivered, (SELECT count(*) FROM published) - count(lag) AS undelivered,
       quantile_disc(lag, 0.5) AS median_lag, quantile_disc(lag, 0.99) AS p99_lag, max(lag) AS max_lag
FROM (SELECT DISTINCT subscriber_topic FROM fanout_routes) LEFT JOIN lags USING (subscriber_topic) GROUP BY ALL"""

# Live jobs, given all data and closed by its end.
SERVICE_MESSAGES = f"""{END_TO_END_FEEDS[:END_TO_END_FEEDS.index("SELECT r.subscriber_topic")].rstrip()}, {_MESSAGES}
SELECT 'main_publisher_topic' AS topic, emoji_type AS record_key, value AS record_value FROM messages
UNION ALL SELECT topic, NULL, value FROM messages CROSS JOIN (
  SELECT DISTINCT cluster_topic AS topic FROM fanout_routes UNION ALL SELECT DISTINCT subscriber_topic FROM fanout_routes)"""

DISTINCT_REACTIONS = f"WITH {timed_topic_cte()} SELECT DISTINCT record_value, event_time FROM timed WHERE event_time IS NOT NULL"

UNCONFIRMED_REQUESTS = f"""WITH {REQUESTS_CTE}
SELECT request_id, received_at, user_id, category AS emoji_type FROM flagged f
WHERE registered AND NOT EXISTS (SELECT 1 FROM topic_sends s WHERE s.request_id = f.request_id AND s.appended_at <= f.received_at + INTERVAL 2 MINUTE)"""

LATE_EVENTS = f"""WITH {_DELIVERED}
SELECT topic_partition, record_offset, emoji_type, event_time FROM marked
WHERE NOT first_delivery AND epoch(window_end) <= (SELECT w FROM watermark)"""

OPEN_WINDOWS = f"""WITH {_DELIVERED}
SELECT emoji_type, window_start, window_end, count(*) AS "count" FROM marked
WHERE first_delivery AND epoch(window_end) > (SELECT w FROM watermark) GROUP BY ALL"""

# Upkeep.
APPEND_DELAYS = """WITH sent AS (
  SELECT date_trunc('minute', received_at) AS minute, (epoch_us(min(appended_at)) - epoch_us(received_at)) / 1e6 AS delay
  FROM ingest_requests JOIN topic_sends USING (request_id) GROUP BY request_id, received_at
)
SELECT minute, count(*) AS sent, count(delay) AS appended, quantile_disc(delay, 0.5) AS median_delay,
       quantile_disc(delay, 0.99) AS p99_delay, max(delay) AS max_delay FROM sent GROUP BY minute"""

AUDIENCE_CURVE = f"""WITH visits AS ({USER_SESSIONS}), minutes AS (
  SELECT user_id, date_trunc('minute', session_start) AS a, date_trunc('minute', session_end) AS b,
         unnest(generate_series(date_trunc('minute', session_start), date_trunc('minute', session_end), INTERVAL 1 MINUTE)) AS minute FROM visits
)
SELECT minute, count(DISTINCT user_id) AS viewers, count(*) FILTER (a = minute) AS came, count(*) FILTER (b = minute) AS went
FROM minutes GROUP BY minute"""

UNKNOWN_GLYPHS = f"""WITH {REQUESTS_CTE}
SELECT emoji_type, count(*) AS requests, count(DISTINCT user_id) AS users FROM flagged
WHERE registered AND NOT EXISTS (SELECT 1 FROM emoji_categories WHERE glyph = emoji_type) GROUP BY emoji_type"""

RESENT_SURGES = f"""WITH records AS (
  SELECT *, json_extract_string(j, '$.emoji_type') AS emoji_type, json_extract_string(j, '$.window_start') AS window_start
  FROM (SELECT *, try(decode(record_value)) AS message, try_cast(try(decode(record_value)) AS JSON) AS j FROM surge_topic) WHERE json_type(j) = 'OBJECT'
), published AS (
  SELECT emoji_type, window_start, first(message ORDER BY broker_time DESC, topic_partition DESC, record_offset DESC) AS message
  FROM records WHERE emoji_type IS NOT NULL AND window_start IS NOT NULL GROUP BY ALL
), received AS {_surges_named_in('feed_deliveries', 'message', 'delivered_at', 'subscriber_topic,')}
SELECT subscriber_topic, emoji_type, window_start, message FROM published CROSS JOIN (SELECT DISTINCT subscriber_topic FROM fanout_routes)
ANTI JOIN received USING (subscriber_topic, emoji_type, window_start)"""

ARCHIVE_WITHOUT_DEPARTED_USERS = f"""SELECT * REPLACE (CASE WHEN user_id IN (SELECT user_id FROM registered_users WHERE user_id IS NOT NULL) THEN user_id END AS user_id)
FROM ({ARCHIVED_RECORDS})"""
