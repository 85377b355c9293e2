"""Structured Streaming jobs.

Each job reads Parquet files arriving in a source folder, keeps its progress in
a checkpoint folder, and writes through ``foreachBatch`` sinks that are
idempotent per micro-batch id, so a restart that replays a batch changes
nothing.  ``trigger(availableNow=True)`` processes what has arrived and stops;
the same code runs continuously with a processing-time trigger.
"""
