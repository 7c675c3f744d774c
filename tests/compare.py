"""Compare a plan's rows with its reference SQL run by DuckDB (used by tests)."""

from __future__ import annotations

import math

import pandas as pd

TABLES = ("ingest_requests", "event_topic", "registered_users", "emoji_categories", "fanout_routes", "surge_topic", "feed_deliveries", "topic_sends")


def duckdb_rows(sql: str, tables: str) -> pd.DataFrame:
    """Run reference SQL over the Parquet tables of a folder, each a view by name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _normal(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, pd.Timestamp):
        value = value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value
        return value.isoformat()
    if hasattr(value, "isoformat"):
        ts = pd.Timestamp(value)
        ts = ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
        return ts.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, float):
        return round(value, 6)
    if hasattr(value, "item"):
        return _normal(value.item())
    return value


def normal_rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Rows as sortable tuples: UTC timestamps, bytes, rounded floats, None for nulls."""
    rows = [tuple(_normal(v) for v in row) for row in frame[columns].itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def differences(spark_frame: pd.DataFrame, duck_frame: pd.DataFrame, limit: int = 5) -> list[str]:
    """Human-readable differences between two results (empty when equal as multisets)."""
    columns = list(spark_frame.columns)
    missing = [c for c in columns if c not in duck_frame.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    left, right = normal_rows(spark_frame, columns), normal_rows(duck_frame, columns)
    if left == right:
        return []
    from collections import Counter
    a, b = Counter(left), Counter(right)
    only_left, only_right = list((a - b).elements()), list((b - a).elements())
    return ([f"{len(left)} vs {len(right)} rows"] + [f"only plan: {r}" for r in only_left[:limit]]
            + [f"only reference: {r}" for r in only_right[:limit]])
