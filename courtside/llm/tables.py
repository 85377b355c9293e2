"""Reading input tables and writing intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from courtside.session import new_work_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a table written once below the session's ``spark.checkpoint.dir``.

    Later reads start from shared files, so nothing upstream is computed twice
    and a lost executor costs only its own unfinished tasks."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def count_up_to(key: Column, bounds: Column, most: int) -> Column:
    """How many of the ascending values in the array ``bounds``, which has at most
    ``most`` elements, do not exceed ``key``; found by binary search."""
    steps = F.lit([1 << i for i in reversed(range(max(1, most.bit_length())))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(bounds, at + step - 1) <= key, at + step).otherwise(at))


def frequent(counted: DataFrame, most: int) -> DataFrame:
    """The rows of ``counted`` with the largest ``n``, at most ``most`` of them.
    Rows of about equal ``n`` are all in or all out, unless the largest alone are
    too many; then any ``most`` of these are returned."""
    levels = counted.withColumn("_level", F.floor(F.log2("n") * 16))
    sizes = sorted(((r["_level"], r["count"]) for r in levels.groupBy("_level").count().collect()), reverse=True)
    if sizes and sizes[0][1] > most:
        return levels.where(F.col("_level") == sizes[0][0]).drop("_level").limit(most)
    least, total = None, 0
    for level, rows in sizes:
        total += rows
        if total > most:
            break
        least = level
    return levels.where(F.col("_level") >= F.lit(least)).drop("_level")
