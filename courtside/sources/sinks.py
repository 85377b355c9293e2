"""Publishing results: tables, views, date partitions and committed versions.

Parquet has no transactions, so anything that must stay readable while it is
replaced is written as a new version folder and committed by appending one row to
a small commit log; readers only ever see committed versions.
"""

from __future__ import annotations

import uuid
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, types as T

from courtside.sources.tables import file_system


def rewrite_table(df: DataFrame, path: str) -> DataFrame:
    """Rebuild a working table from a query (full overwrite) and return it as stored.
    The table cannot be read meanwhile."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Rebuild a table from a query and return it as stored.  Readers keep the
    version before until the new one is complete, also if the write stops halfway."""
    return VersionedTable(df.sparkSession, path).write(df)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a query under a name without materialising it."""
    df.createOrReplaceTempView(name)
    return df


def ensure_table(spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: list[str] | None = None) -> None:
    """Create an empty table at ``path`` unless one is already there."""
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def reset_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Replace a table by an empty one of the given schema (a full refresh)."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def clear_table(spark: SparkSession, path: str) -> None:
    """Delete every row of the table at ``path`` and keep its schema."""
    schema = spark.read.parquet(path).schema
    reset_table(spark, path, schema)


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    fs, hadoop_path = file_system(spark, path)
    return fs.exists(hadoop_path)


def _remove_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = file_system(spark, path)
    fs.delete(hadoop_path, True)


def attempt_folder(version: int) -> str:
    """A folder name unique to one write attempt of ``version``."""
    return f"{version:08d}-{uuid.uuid4().hex[:12]}"


class CommitLog:
    """The committed versions of a table: one empty file per commit in ``path``,
    whose name says all.  Creating a file is one step on any file system, so a
    version is committed or not.  The process holding the log is its single writer,
    so the log is read once and then tracked in memory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._entries: list[tuple[int, str | None, str]] | None = None

    def entries(self) -> list[tuple[int, str | None, str]]:
        """(version, tag, folder) of every commit, oldest first."""
        if self._entries is None:
            fs, path = file_system(self.spark, self.path)
            names = [status.getPath().getName().split(",") for status in fs.listStatus(path)] if fs.exists(path) else []
            self._entries = sorted((int(version), unquote(tag) or None, folder) for version, tag, folder in names)
        return self._entries

    def folders(self) -> list[str]:
        return [folder for _, _, folder in self.entries()]

    def last(self) -> tuple[int, str | None, str] | None:
        entries = self.entries()
        return entries[-1] if entries else None

    def next_version(self) -> int:
        last = self.last()
        return 1 if last is None else last[0] + 1

    def append(self, version: int, tag: str | None, folder: str) -> None:
        fs, path = file_system(self.spark, f"{self.path}/{version:08d},{quote(tag or '', safe='')},{folder}")
        fs.create(path, False).close()
        self.entries().append((version, tag, folder))


class VersionedTable:
    """A table replaced by whole versions: ``<root>/<attempt>/`` plus ``<root>/commits``.

    ``write`` puts a DataFrame in a folder of its own and then appends a commit
    row naming it; a run that dies before the commit leaves the previous version
    as the current one, and its folder is never read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/commits")
        self._written: list[str] = []

    def read(self, schema: T.StructType | None = None) -> DataFrame | None:
        last = self.log.last()
        if last is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{self.root}/{last[2]}")

    def stage(self, df: DataFrame) -> tuple[str, DataFrame]:
        """Write ``df`` as the next version without committing it; returns the
        attempt folder and the staged rows, for checks before ``commit``."""
        folder = attempt_folder(self.log.next_version())
        df.write.mode("overwrite").parquet(f"{self.root}/{folder}")
        return folder, self.spark.read.parquet(f"{self.root}/{folder}")

    def commit(self, folder: str, tag: str | None = None) -> DataFrame:
        self.log.append(self.log.next_version(), tag, folder)
        return self.spark.read.parquet(f"{self.root}/{folder}")

    def write(self, df: DataFrame, tag: str | None = None, commit: bool = True) -> DataFrame:
        folder, staged = self.stage(df)
        self._written.append(folder)
        return self.commit(folder, tag) if commit else staged

    def replace_keys(self, batch: DataFrame, key: list[str], schema: T.StructType, tag: str | None = None, commit: bool = True) -> None:
        """Replace all rows that share their ``key`` with a row of ``batch`` by the
        batch, in one version; other rows stay.  Keys compare NULL-safely."""
        batch = batch.select(*schema.fieldNames())
        current = self.read(schema)
        if current is not None:
            keys = batch.select(*key).distinct()
            same = reduce(lambda a, b: a & b, [current[k].eqNullSafe(keys[k]) for k in key])
            batch = current.join(keys, same, "left_anti").unionByName(batch)
        self.write(batch, tag, commit)

    def drop_superseded(self) -> None:
        """Delete the versions that this object wrote, except for the last two: a
        reader may still be at the one before the current."""
        while len(self._written) > 2:
            _remove_folder(self.spark, f"{self.root}/{self._written.pop(0)}")
