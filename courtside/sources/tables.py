"""Raw tables stored as Parquet, one folder or file per table under a root."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from courtside.schemas import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``.  Raw tables are read with their declared
    schema so that a differently typed file fails loudly instead of drifting."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that serves ``path``, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


class RawTables:
    """The four raw tables of one root, read lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    @property
    def matches(self) -> DataFrame:
        return read_table(self.spark, self.root, "raw_matches")

    @property
    def players(self) -> DataFrame:
        return read_table(self.spark, self.root, "raw_players")

    @property
    def rankings(self) -> DataFrame:
        return read_table(self.spark, self.root, "raw_rankings")

    @property
    def live(self) -> DataFrame:
        return read_table(self.spark, self.root, "live_rankings")


@dataclass
class LoadedTables:
    """The four raw tables as given."""

    matches: DataFrame
    players: DataFrame
    rankings: DataFrame
    live: DataFrame
