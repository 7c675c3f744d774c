"""Ready-made analyses over a folder of the pipeline's tables.

Each function takes ``(spark, tables)`` where ``tables`` is a folder holding
``ingest_requests``, ``event_topic``, ``registered_users``,
``emoji_categories`` and ``fanout_routes`` as Parquet, and returns a
DataFrame.  Jobs that stream write under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

