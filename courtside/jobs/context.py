"""Where a job run reads and writes."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from courtside.session import checkpoint_root
from courtside.sources.tables import LoadedTables, RawTables


class JobContext:
    """Input tables of ``root`` and the warehouse folder for outputs built from them."""

    def __init__(self, spark: SparkSession, root: str, warehouse: str | None = None,
                 raw: LoadedTables | None = None):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark, self.root = spark, root.rstrip("/")
        self.raw = raw or RawTables(spark, self.root)
        self._warehouse = warehouse

    @property
    def warehouse(self) -> str:
        """Resolved on first use, so jobs that only read need no shared folder."""
        if self._warehouse is None:
            digest = hashlib.sha1(self.root.encode()).hexdigest()[:12]
            self._warehouse = f"{checkpoint_root(self.spark)}/courtside/warehouse/{digest}"
        return self._warehouse.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.warehouse, *parts])
