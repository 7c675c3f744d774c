"""Starting, draining and stopping streaming queries.

A deployed job runs on a processing-time trigger until it is stopped.  A run
over data that is already there uses ``availableNow``: it processes every
file present at start, then the no-data batch that a moved watermark needs,
and stops.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# The end-of-stream marker: one event-time row far beyond any accepted time
# (epoch seconds 10**12, beyond the year 9999 limit).  It weighs nothing in a
# count but moves the watermark past every window, so append-mode queries
# emit their last windows.
END_OF_STREAM_SECONDS = 10**12
MARKER_SCHEMA = "event_time timestamp"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def write_end_marker(spark: SparkSession, control: str) -> None:
    """Append the end-of-stream marker to a control folder."""
    spark.sql(f"SELECT timestamp_seconds({END_OF_STREAM_SECONDS}L) AS event_time") \
        .write.mode("append").parquet(control)


def open_control(spark: SparkSession, control: str) -> None:
    """Make sure that a control folder exists, so that a stream can be opened on it."""
    spark.createDataFrame([], MARKER_SCHEMA).write.mode("append").parquet(control)


def run_to_end(spark: SparkSession, control: str, begin: Callable[[], StreamingQuery]) -> None:
    """Process all present data, then close the windows that are still open.

    ``begin`` starts the availableNow query; it is called twice on one
    checkpoint.  The marker is written in between: earlier, it would move the
    watermark ahead of data that later micro-batches bring.
    """
    await_done(begin())
    write_end_marker(spark, control)
    await_done(begin())


def control_stream(spark: SparkSession, control: str) -> DataFrame:
    """The control folder as a stream of marker rows."""
    return spark.readStream.schema(MARKER_SCHEMA).parquet(control)


def start(writer: DataStreamWriter, checkpoint: str, trigger: str | None = None,
          query_name: str | None = None, state_partitions: int | None = None, large_state: bool = False) -> StreamingQuery:
    """Start a query on its own checkpoint; ``trigger=None`` means availableNow.

    A stateful query keeps its state in as many partitions as shuffles had
    when it first started, fixed by the checkpoint from then on: the
    session's ``spark.sql.shuffle.partitions``, or ``state_partitions``.
    ``large_state`` keeps state on disk, for more keys than fit into memory.
    """
    spark = SparkSession.active()
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    wanted = {}
    if state_partitions is not None:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    if large_state:
        wanted["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB
    previous = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        return writer.start()  # the query keeps the settings it was started with
    finally:
        for name, value in previous.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def await_done(query: StreamingQuery, timeout: float | None = None) -> StreamingQuery:
    """Wait for an availableNow query to finish, without limit unless given one; re-raise its failure."""
    if timeout is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout):
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout}s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def _past_marker(progress) -> bool:
    # Watermarks are printed as ISO instants; years past 9999 get a sign.
    if progress is None:
        return False
    watermark = (progress["eventTime"] or {}).get("watermark", "")
    return watermark.startswith("+")


def pass_end_marker(query: StreamingQuery, timeout: float | None = None, poll: float = 0.2) -> StreamingQuery:
    """Wait until a triggered query has emitted everything that the end-of-stream marker closed."""
    query.processAllAvailable()
    deadline = None if timeout is None else time.monotonic() + timeout
    while not _past_marker(query.lastProgress):
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
        if deadline is not None and time.monotonic() > deadline:
            query.stop()
            raise TimeoutError("streaming query did not pass the end-of-stream marker")
        time.sleep(poll)
    return query


def drain_and_stop(query: StreamingQuery, timeout: float | None = None, poll: float = 0.2) -> StreamingQuery:
    """Stop a triggered query once it has emitted everything the marker closed."""
    pass_end_marker(query, timeout, poll).stop()
    return query
