"""Defaults of the reaction pipeline and the Spark settings it is tuned for."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Pipeline defaults: a surge is more than 220 events of one category inside a
# tumbling 2-second event-time window; windows close 2 seconds of event time
# after their end; the publishing query fires every 2 seconds.
SURGE_THRESHOLD = 220
WINDOW_DURATION = "2 seconds"
WATERMARK_DELAY = "2 seconds"
PUBLISH_TRIGGER = "2 seconds"

# Epoch seconds are accepted in [0, 253402300800): up to the end of year 9999.
EPOCH_SECONDS_LIMIT = 253402300800

# Category of any glyph that is not in the lookup table (null included).
UNKNOWN_CATEGORY = "unknown"

# Receipt statuses and messages of the ingest endpoint.
ACCEPTED_STATUS = 200
ACCEPTED_MESSAGE = "Emoji received"
REFUSED_STATUS = 403
REFUSED_MESSAGE = "User not found"

# Settings the jobs are designed for.  AQE re-plans joins at run time: a
# registry whose shuffle output turns out small becomes a broadcast join, and
# a hot user id (one load client can post a tenth of all requests) is split
# by the skew-join rule.  Times are always UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    "spark.ui.enabled": "false",
}


def ship_with_tasks(module) -> None:
    """Pickle a module's functions and classes by value when Spark sends them to tasks.

    Python workers then need no copy of this package; only the module's own
    imports (pandas, the standard library) must be installed on executors.
    """
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(module)


def build_session(master: str | None = None, app_name: str = "surgeline",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is the session's ``spark.checkpoint.dir``.  Only a local-mode session
    without one gets a fresh private folder; a cluster must name a shared one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="surgeline-")
    sc.setCheckpointDir(folder)
    # setCheckpointDir adds a random sub-folder; use the one Spark reports.
    return (sc.getCheckpointDir() or folder).rstrip("/")


def materialize(df, name: str = "stage"):
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Cuts the lineage: later reads, and a lost executor's retries, use the
    written rows instead of recomputing them (decoding JSON is the costly
    step this saves).  Parquet keeps the copy compressed and columnar, so
    each later reader fetches only the columns it uses.
    """
    spark = df.sparkSession
    path = work_area(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def work_area(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"
