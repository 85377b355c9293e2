"""Runnable jobs and queries: functions of ``(spark, root)``, where ``root`` is
the folder holding the input tables as ``<name>.parquet``.

Jobs that publish tables write them below the session's shared checkpoint folder
(``spark.checkpoint.dir``), in a warehouse folder derived from ``root`` so that a
rerun on the same input overwrites its own earlier output.
"""
