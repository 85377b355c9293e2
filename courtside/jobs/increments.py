"""Yearly match counts kept current from what changes between extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from courtside.jobs.history import overview_extracts
from courtside.session import new_work_dir
from courtside.sources.sinks import CommitLog, attempt_folder
from courtside.sources.tables import read_table

GROUP = ["match_year", "surface"]
DELTAS = "tourney_id string, match_year int, surface string, delta long"
COUNTS = "match_year int, surface string, matches long"


class YearlyCounts:
    """Matches per start year and surface at ``root``, updated extract by extract.

    An update compares the extract with what is known of each tournament, stores only
    the differences (``deltas``, append-only) and adds them to the counts.  Both count
    once the update is in the commit log; until then readers see the counts before."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/commits")

    def read(self) -> DataFrame:
        last = self.log.last()
        return self.spark.createDataFrame([], COUNTS) if last is None else self.spark.read.schema(COUNTS).parquet(f"{self.root}/counts/{last[2]}")

    def deltas(self) -> DataFrame:
        """Committed differences with the ``commit`` that brought them."""
        if self.log.last() is None:
            return self.spark.createDataFrame([], DELTAS + ", commit string")
        stored = self.spark.read.schema(DELTAS + ", commit string").parquet(f"{self.root}/deltas")
        return stored.where(F.col("commit").isin(self.log.folders()))

    def update(self, extract: DataFrame, run_ts: dt.datetime, commit: bool = True) -> None:
        """Take over one whole extract.  ``commit=False`` stops after writing, as a job
        killed before its commit would."""
        version = self.log.next_version()
        folder = attempt_folder(version)
        rows = extract.select("tourney_id", F.year("tourney_date").alias("match_year"), "surface", F.lit(1).cast("long").alias("delta"))
        known = self.deltas().select("tourney_id", *GROUP, F.negative("delta").alias("delta"))
        changed = rows.unionByName(known).groupBy("tourney_id", *GROUP).agg(F.sum("delta").alias("delta")).where("delta != 0")
        changed.write.parquet(f"{self.root}/deltas/commit={folder}")
        changed = self.spark.read.schema(DELTAS).parquet(f"{self.root}/deltas/commit={folder}")
        counts = self.read().unionByName(changed.select(*GROUP, F.col("delta").alias("matches")))
        counts.groupBy(*GROUP).agg(F.sum("matches").alias("matches")).where("matches > 0").write.parquet(f"{self.root}/counts/{folder}")
        if commit:
            self.log.append(version, run_ts.isoformat(), folder)

    def changes(self) -> DataFrame:
        """``run_ts, match_year, surface, matches_before, matches`` of every group that a run changed."""
        runs = self.spark.createDataFrame([(folder, dt.datetime.fromisoformat(tag)) for _, tag, folder in self.log.entries()],
                                          "commit string, run_ts timestamp")
        so_far = Window.partitionBy(*GROUP).orderBy("run_ts")  # one row per run
        return (self.deltas().groupBy("commit", *GROUP).agg(F.sum("delta").alias("delta")).where("delta != 0").join(runs, "commit")
                .withColumn("matches", F.sum("delta").over(so_far))
                .select("run_ts", *GROUP, (F.col("matches") - F.col("delta")).alias("matches_before"), "matches"))


def changed_marts_only(spark: SparkSession, root: str) -> DataFrame:
    """Apply every delivered overview extract in turn and report the counts that each
    of them changed."""
    counts = YearlyCounts(spark, new_work_dir(spark, "yearly_counts"))
    for run_ts, extract in overview_extracts(spark, read_table(spark, root, "overview_runs")):
        counts.update(extract, run_ts)
    return counts.changes()


# Reference SQL (DuckDB dialect): full counts of every run, compared with the run before.
CHANGED_COUNTS_SQL = """
WITH c AS (SELECT run_ts, CAST(year(tourney_date) AS INTEGER) AS y, surface AS s, count(*) AS n FROM overview_runs WHERE run_ts IS NOT NULL GROUP BY ALL),
a AS (SELECT r.run_ts, g.y, g.s, coalesce(c.n, 0) AS n FROM (SELECT DISTINCT run_ts FROM c) r CROSS JOIN (SELECT DISTINCT y, s FROM c) g
      LEFT JOIN c ON c.run_ts = r.run_ts AND c.y IS NOT DISTINCT FROM g.y AND c.s IS NOT DISTINCT FROM g.s),
b AS (SELECT *, lag(n, 1, 0) OVER (PARTITION BY y, s ORDER BY run_ts) AS was FROM a)
SELECT run_ts, y, s, was, n FROM b WHERE was <> n
"""
