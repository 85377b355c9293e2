"""The whole refresh in one run: archive, raw tables, marts, checks, history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from courtside.jobs.context import JobContext
from courtside.jobs.ingest import DATASETS, archive_lines, bulk_load, dataset_lines
from courtside.jobs.transform import mart_counts, transform
from courtside.schemas import RAW_SCHEMAS
from courtside.session import new_work_dir
from courtside.sources.tables import LoadedTables, read_table


def refresh_warehouse_from_archive(spark: SparkSession, root: str) -> DataFrame:
    """Load the archived lines, rebuild the marts from them and check these; the
    history is written only if every check passes.

    Returns one row per loaded table, mart, check and the history: ``stage, item,
    rows, status``.  A check with NULLs is ``failed``, which callers should treat as
    a failed run; the marts stay published.  Each run writes a warehouse of its own."""
    warehouse = new_work_dir(spark, "archive_refresh")
    lines = archive_lines(spark, root)
    loads = bulk_load({d: dataset_lines(lines, d) for d in DATASETS}, lines, f"{warehouse}/raw")
    loaded = {d: spark.read.schema(RAW_SCHEMAS[d]).parquet(f"{warehouse}/raw/{d}") for d in DATASETS}
    raw = LoadedTables(loaded["raw_matches"], loaded["raw_players"], loaded["raw_rankings"],
                       read_table(spark, root, "live_rankings"))
    stored, report, history = transform(JobContext(spark, root, warehouse, raw))

    ok, written = F.lit("ok").alias("status"), 0 if history is None else history.count()
    return reduce(DataFrame.unionByName, [
        loads.select(F.lit("load").alias("stage"), F.col("dataset").alias("item"), F.col("rows_loaded").alias("rows"), ok),
        mart_counts(stored).select(F.lit("mart").alias("stage"), F.col("mart").alias("item"), "rows", ok),
        report.select(F.lit("check").alias("stage"), F.concat_ws(".", "model", "column").alias("item"),
                      F.col("failures").alias("rows"), F.when(F.col("passed"), "ok").otherwise("failed").alias("status")),
        spark.createDataFrame([("history", "dashboard_overview_snapshot", written, "skipped" if history is None else "ok")],
                              "stage string, item string, rows long, status string")])
