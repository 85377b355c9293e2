"""The latest known fact as of a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def latest_on_or_before(asked: DataFrame, facts: DataFrame, key: str, day: str) -> DataFrame:
    """``asked`` with column ``found`` of the key's latest row of ``facts`` on or
    before the day, or NULL.

    ``facts`` has one row per key and day.  Both are sorted together once per key,
    so no fact is paired with every later day."""
    both = facts.select(key, day, F.lit(False).alias("_asked"), "found").unionByName(
        asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy(key).orderBy(day, "_asked").rowsBetween(Window.unboundedPreceding, 0)
    return (both.withColumn("found", F.last("found", ignorenulls=True).over(so_far))
            .where("_asked").select(*asked.columns, "found"))
