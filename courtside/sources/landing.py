"""The landing folder of archived CSV files: listing, selection and lines.

``read_lines`` keeps files splittable: it reads them with the text source,
numbers lines within each file split from the scan order, and turns that into
file line numbers with the per-split line counts (one small row per split).  No
file is read whole by one task, and no line passes through Python.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from courtside.sources.tables import file_system

# File name patterns selecting each raw table's files; a pattern must match the
# entire path.  Yearly match files, player files and decade ranking files.
DATASET_PATTERNS = {
    "raw_matches": r".*atp_matches_[0-9]{4}[.]csv",
    "raw_players": r".*atp_players[.]csv",
    "raw_rankings": r".*atp_rankings_[0-9]{2}s[.]csv",
}


def _full_match(column, pattern: str):
    return column.rlike(rf"\A(?:{pattern})\z")


def relative_path(file_path, root: str):
    """The part of a scanned file's URI below ``root``."""
    bare = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", root.rstrip("/"))
    bare = re.sub(r"^/+", "/", bare)
    return F.regexp_extract(file_path, "^.*?" + re.escape(bare) + "/(.*)$", 1)


def list_source_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` (recursively) with its length in bytes, empty and
    hidden ones included.  Asks the file system for its listing; reads no file."""
    fs, folder = file_system(spark, root)
    prefix = len(fs.makeQualified(folder).toUri().getPath().rstrip("/")) + 1
    listing, files = fs.listFiles(folder, True), []
    while listing.hasNext():
        status = listing.next()
        files.append((status.getPath().toUri().getPath()[prefix:], status.getLen()))
    return spark.createDataFrame(files, "path string, length bigint")


def dataset_of(path) -> "F.Column":
    """Which raw table a file path feeds, or NULL."""
    out = F.lit(None).cast("string")
    for name, pattern in reversed(list(DATASET_PATTERNS.items())):
        out = F.when(_full_match(path, pattern), F.lit(name)).otherwise(out)
    return out


def select_source_files(paths: DataFrame) -> DataFrame:
    """``(path, dataset)`` for each distinct path."""
    distinct = paths.select("path").distinct()
    return distinct.select("path", dataset_of(F.col("path")).alias("dataset"))


def read_lines(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """``(path, line_no, line)`` for every physical line of the files under
    ``root`` whose relative path fully matches ``pattern`` (all files if None).

    Invalid UTF-8 bytes become U+FFFD.  The path filter is on file metadata, so
    unselected files are pruned before reading."""
    raw = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
           .text(root)
           .select(F.col("value"), F.col("_metadata.file_path").alias("file"),
                   F.col("_metadata.file_block_start").alias("block")))
    if pattern is not None:
        raw = raw.where(_full_match(relative_path(F.col("file"), root), pattern))
    raw = raw.withColumn("seq", F.monotonically_increasing_id())
    splits = raw.groupBy("file", "block").agg(F.min("seq").alias("first_seq"),
                                               F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    lines = raw.join(splits.drop("n"), ["file", "block"])
    return lines.select(
        relative_path(F.col("file"), root).alias("path"),
        (F.col("offset") + F.col("seq") - F.col("first_seq") + 1).alias("line_no"),
        F.make_valid_utf8(F.col("value")).alias("line"))
