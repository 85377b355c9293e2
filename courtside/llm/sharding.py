"""Shards of nearly equal size, cut at sampled splitters.

Documents are ordered by a hash of their text, so equal texts lie side by side.
Size-weighted samples of that order give quantile boundaries; the ranges between
them are numbered independently, and only one row of totals per range is ever
brought together.  A text so frequent that it fills several quantiles makes an
overfull range, which is subdivided by row.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Window, functions as F

from courtside.llm.tables import count_up_to, written

ROW_OVERHEAD = 16
ROWS_PER_RANGE = 250_000
DRAWS_PER_RANGE = 32
KEEP_TOGETHER = 0.01


def _sampled_splitters(rows: DataFrame, total: int, ranges: int) -> Counter:
    """Boundaries at the ``ranges`` quantiles of the size-weighted key order, each
    with the number of quantiles that fall on it.

    A row is drawn once for every whole ``step`` bytes it holds and once more with
    the probability of the remainder, decided by a hash of its number, so a
    repeated run draws the same sample."""
    step = max(1, total // (ranges * DRAWS_PER_RANGE))
    chance = F.pmod(F.xxhash64("row", F.lit("draw")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    draws = rows.select("text_key", F.floor(F.col("size") / step + chance).alias("n")).where("n > 0")
    sample = sorted((r.text_key, r.n) for r in draws.groupBy("text_key").agg(F.sum("n").alias("n")).collect())
    drawn, seen, found = sum(n for _, n in sample), 0, Counter()
    for key, n in sample:
        before, seen = seen, seen + n
        found[key] += seen * ranges // drawn - before * ranges // drawn
    return +found


def assign_shards(documents: DataFrame, shards: int = 40, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row per row of ``documents``: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 length plus a fixed overhead of 16 bytes; a null
    text counts as empty.  Shards hold nearly equal sums of ``size``: they differ
    by at most twice a group of equal texts of 1% of a shard, or two documents.  Equal
    texts share a shard unless together they are larger than that.  ``slot``
    numbers the rows of a shard from 0 without gaps.  Repeated rows and null ids
    are kept as rows of their own; an empty table gives an empty result."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = written(documents.select(
        F.col(id_column).alias("doc_id"),
        (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"),
        F.monotonically_increasing_id().alias("row")), "shard-rows")
    count, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(shards, count // ROWS_PER_RANGE)
    found = _sampled_splitters(rows, total, ranges)
    hot = {key: n for key, n in found.items() if n > 1}
    parts = F.lit(1) if not hot else F.coalesce(
        F.get(F.lit(list(hot.values())), F.array_position(F.lit(list(hot)), F.col("text_key")).cast("int") - 1), F.lit(1))
    dealt = (rows.withColumn("range", count_up_to(F.col("text_key"), F.lit(sorted(found)), len(found)) if found else F.lit(0))
             .withColumn("part", F.when(parts == 1, F.lit(-1)).otherwise(
                 F.pmod(F.xxhash64("row", F.lit("part")), parts).cast("int"))))

    sums = sorted((r.range, r.part, r.size, r.n) for r in dealt.groupBy("range", "part").agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect())
    starts, size_before, rows_before = [], 0, 0
    for at, part, size, n in sums:
        starts.append((at, part, size_before, rows_before))
        size_before, rows_before = size_before + size, rows_before + n
    starts = rows.sparkSession.createDataFrame(
        starts, "range int, part int, size_before long, rows_before long")

    piece = Window.partitionBy("range", "part").orderBy("text_key", "row")
    group = Window.partitionBy("range", "part", "text_key")
    shard_size = total / shards
    placed = (dealt.join(F.broadcast(starts), ["range", "part"])
              .withColumn("before", F.col("size_before") + F.sum("size").over(
                  piece.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
              .withColumn("position", F.col("rows_before") + F.row_number().over(piece) - 1)
              .withColumn("group_size", F.sum("size").over(group))
              .withColumn("middle", F.when(
                  F.col("group_size") <= KEEP_TOGETHER * shard_size,
                  F.min("before").over(group) + F.col("group_size") / 2).otherwise(F.col("before") + F.col("size") / 2)))
    placed = written(placed.select(
        "doc_id", "size", "text_crc32", "position",
        F.least(F.lit(shards - 1), F.floor(F.col("middle") / F.lit(shard_size or 1.0))).cast("int").alias("shard")),
        "shards")
    first = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot"))


def write_shards(documents: DataFrame, assigned: DataFrame, path: str, id_column: str = "doc_id") -> None:
    """Write ``documents`` with unique ids as one folder per shard, several files
    each, with the slot as a column."""
    places = assigned.select(F.col("doc_id").alias(id_column), "shard", "slot")
    (documents.drop("shard", "slot").join(places, id_column)
     .repartition("shard", F.floor(F.col("slot") / ROWS_PER_RANGE))
     .write.partitionBy("shard").parquet(path))
