"""Micro-batch sinks that survive replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

from courtside.sources.sinks import VersionedTable


class KeyedTable:
    """A table whose rows are replaced by key as micro-batches arrive.

    Each batch's upsert is committed as a new version tagged with the batch id;
    a batch id already committed is skipped, so replaying a batch after a
    restart applies it once.  Keys compare NULL-safely.  Superseded versions
    that this run wrote are deleted."""

    def __init__(self, spark: SparkSession, root: str, key: list[str], schema: T.StructType):
        self.spark, self.key, self.schema = spark, key, schema
        self.table = VersionedTable(spark, root)

    def read(self) -> DataFrame:
        current = self.table.read(self.schema)
        return current if current is not None else self.spark.createDataFrame([], self.schema)

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if any(t == tag for _, t, _ in self.table.log.entries()):
            return
        self.table.replace_keys(batch, self.key, self.schema, tag)
        self.table.drop_superseded()
