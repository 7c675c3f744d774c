"""surgeline: live reaction analytics on Spark.

Viewers post emoji reactions; the ingest job admits registered users, maps
each glyph to a category and publishes events; the aggregator counts
categories in event-time windows and publishes the windows that surge past a
threshold; the publisher fans each surge out to cluster and subscriber feeds.

Every step is a ``DataFrame -> DataFrame`` function that works on batch and
streaming input alike (``surgeline.operators`` / ``surgeline.functions``);
``surgeline.streaming`` wires them into long-running jobs with checkpoints,
and ``surgeline.plans`` holds ready-made analyses over a folder of tables.
"""

from surgeline.config import (
    SURGE_THRESHOLD,
    WATERMARK_DELAY,
    WINDOW_DURATION,
    build_session,
    work_area,
)

__all__ = [
    "SURGE_THRESHOLD",
    "WATERMARK_DELAY",
    "WINDOW_DURATION",
    "build_session",
    "work_area",
]
